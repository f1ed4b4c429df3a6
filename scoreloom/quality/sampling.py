"""Reproducible stratified sampling of students for manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from scoreloom.operators.joins import lookup_join
from scoreloom.sources.tables import read_model

STUDENTS_PER_SCHOOL = 5


def sample_per_school(students: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample uniformly without replacement within each school code and add sampling weights.

    Students are ordered by a seeded hash of their key, so the sample is deterministic across
    partitionings and retries. Spark applies the limit in each task before the shuffle, so a large
    school shuffles only a few rows per task.
    """
    school_window = Window.partitionBy("school_code").orderBy(
        xxhash64(lit(seed), "student_key"), "student_key"
    )
    sampled = students.select(
        "school_code",
        row_number().over(school_window).alias("draw_number"),
        "student_key",
    ).filter(col("draw_number") <= sample_size)
    stratum_sizes = students.groupBy("school_code").agg(
        count("*").alias("stratum_size")
    )
    return lookup_join(
        sampled, stratum_sizes, ["school_code"], nulls_match=True
    ).withColumn(
        "sample_weight", col("stratum_size") / least("stratum_size", lit(sample_size))
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample up to five students per school code, weighted to represent the whole school."""
    return sample_per_school(
        read_model(spark, data_dir).students, STUDENTS_PER_SCHOOL, seed
    )
