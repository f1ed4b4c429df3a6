"""Helpers for overriding Spark session settings and inspecting query plans in tests."""

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Disable auto-broadcast and lower the skew thresholds so small tables are planned like large ones.
FORCE_SKEW_HANDLING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_initial_plan(df: DataFrame) -> str:
    """Return the physical plan based only on planner estimates, before AQE."""
    return df._jdf.queryExecution().sparkPlan().toString()
