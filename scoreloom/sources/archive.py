"""Restoring archived deliveries, the `feed_files` and `feed_lines` tables, to a landing folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnull,
    lit,
    lpad,
    raise_error,
    regexp_replace,
    substring_index,
    when,
)

from scoreloom.operators.joins import lookup_join
from scoreloom.operators.ranking import id_blocks, with_preceding_weight
from scoreloom.sources.delimited import COMMA
from scoreloom.sources.filesystem import Folder
from scoreloom.sources.landing import write_deliveries
from scoreloom.sources.tables import read_table


class Archive:
    """Archived files and lines, keyed by delivery name and line number."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._files = read_table(spark, data_dir, "feed_files").withColumn(
            "delivery", _delivery_name()
        )
        self._file_ids = self._files.select("delivery", "file_id")
        self._unnumbered = read_table(spark, data_dir, "feed_lines")
        numbered_lines = with_preceding_weight(
            self._unnumbered,
            group=["file_id"],
            blocks=id_blocks("line_id"),
            order=col("line_id"),
            weight=lit(1),
        ).withColumn("line_number", col("weight_before") + 1)
        self._lines = lookup_join(numbered_lines, self._file_ids, ["file_id"], "inner")

    def restore(self, landing: str) -> None:
        """Write the files to a new landing folder; one without a header has no bytes."""
        line_counts = self._unnumbered.groupBy("file_id").agg(
            count("*").alias("line_count")
        )
        files_with_header = self._files.dropna(subset="header_line").join(
            line_counts, "file_id", "left"
        )
        text = col("line_text")
        # An embedded newline would shift all subsequent line numbers.
        newline_error = raise_error(
            format_string("archived line %d has a line break", "line_id")
        )
        lines = self._lines.withColumn(
            "text", when(text.contains("\n"), newline_error).otherwise(text)
        )
        write_deliveries(files_with_header.fillna(0, ["line_count"]), lines, landing)
        folder = Folder(self._spark, landing)
        for (name,) in (
            self._files.filter(isnull("header_line")).select("delivery").collect()
        ):
            folder.create_text(name, "")

    def with_file_ids(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.join(self._file_ids, "delivery")

    def with_line_ids(self, lines: DataFrame) -> DataFrame:
        join_keys = ["delivery", "line_number"]
        return lines.join(
            self._lines.select(*join_keys, "line_id", "file_id"), join_keys
        )


def _delivery_name() -> Column:
    """Build a unique name encoding the file date and separator, sortable by file id per date."""
    sort_key = lpad(F.hex(col("file_id").bitwiseXOR(-(2**63))), 16, "0")
    stem = regexp_replace(substring_index("file_name", ".", 1), "[^A-Za-z0-9-]", "_")
    extension = when(col("cell_separator") == COMMA, ".csv").otherwise(".txt")
    return concat_ws(
        "_", col("file_date").cast("string"), sort_key, concat(stem, extension)
    )
