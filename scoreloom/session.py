"""SparkSession setup for the CLI."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive execution to split skewed partitions, which is worth an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, and the code generated to convert a
    # full feed row exceeds it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One load generates more classes than the default cache size of 100, so a stream would
    # recompile them for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Streams keep one state row per student; use RocksDB so state need not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site per expression slows down building 61-column selects.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "scoreloom", settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by `settings`.

    The master, memory and shuffle partition count are left to spark-submit.
    """
    conf = SparkConf().setAll(list({**DEFAULTS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
