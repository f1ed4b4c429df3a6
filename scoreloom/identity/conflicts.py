"""Detection of student ids that appear to be shared by more than one person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    lower,
    substring,
)

from scoreloom.functions.text import trimmed
from scoreloom.schema import FIELDS
from scoreloom.sources.tables import read_model, read_table


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting birth dates, surnames or schools across stored and staged rows."""
    columns = ["cb_id", "birth_date", "last_name", "school_code"]
    students = read_model(spark, data_dir).students.select(
        *columns, lit(True).alias("is_stored")
    )
    staged_df = read_table(spark, data_dir, "feed_staged").select(
        *[FIELDS[column].source for column in columns], lit(False)
    )
    combined_df = students.union(staged_df).select(
        trimmed("cb_id").alias("cb_id"),
        substring(trimmed("birth_date"), 1, 10).alias("birth_date"),
        lower(trimmed("last_name")).alias("last_name"),
        trimmed("school_code").alias("school_code"),
        "is_stored",
    )
    return (
        combined_df.filter(col("cb_id").isNotNull())
        .groupBy("cb_id")
        .agg(
            count_distinct("birth_date").alias("birth_dates"),
            count_distinct("last_name").alias("last_names"),
            count_distinct("school_code").alias("school_codes"),
            count_if("is_stored").alias("stored_rows"),
            count_if(~col("is_stored")).alias("staged_rows"),
        )
        .filter(greatest("birth_dates", "last_names", "school_codes") > 1)
    )
