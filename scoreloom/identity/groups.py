"""Grouping of student ids and school names into connected components by shared values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    trim,
)

from scoreloom.functions.codes import normalise_school_code
from scoreloom.functions.text import is_blank, trimmed
from scoreloom.operators.components import components_by_shared_link
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.latest import most_frequent
from scoreloom.sources.tables import read_table, table_path
from scoreloom.sources.workspace import Workspace, resolve_output_folder, save_table


def student_identity_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group student ids that share a district id or email address, directly or transitively."""
    path = table_path(
        resolve_output_folder(spark, "student_identity_groups", output),
        "identity_groups",
    )
    with Workspace(spark) as workspace:
        return save_table(
            _build_id_groups(read_table(spark, data_dir, "feed_raw"), workspace), path
        )


def _build_id_groups(raw_df: DataFrame, workspace: Workspace) -> DataFrame:
    rows_with_id = raw_df.filter(~is_blank("cb_id"))
    node = trim("cb_id").alias("node")
    link_keys = array(
        concat(lit("id "), trimmed("secondary_id")),
        concat(lit("mail "), lower(trimmed("email"))),
    )
    components = components_by_shared_link(
        rows_with_id.select(node, explode(link_keys).alias("link")), workspace
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return (
        rows_with_id.select(node)
        .distinct()
        .join(lookup_join(components, groups, ["component"]), "node", "left")
        .select(
            col("node").alias("cb_id"),
            coalesce("least", "node").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def school_alias_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group school names that share a code, using the most frequent as the canonical name."""
    path = table_path(
        resolve_output_folder(spark, "school_alias_groups", output), "school_aliases"
    )
    with Workspace(spark) as workspace:
        return save_table(
            _build_alias_groups(read_table(spark, data_dir, "feed_raw"), workspace),
            path,
        )


def _build_alias_groups(raw_df: DataFrame, workspace: Workspace) -> DataFrame:
    name_code_counts = workspace.save(
        raw_df.filter(~is_blank("ai_name"))
        .groupBy(
            trim("ai_name").alias("node"),
            normalise_school_code("ai_code").alias("link"),
        )
        .count()
    )
    components = lookup_join(
        name_code_counts,
        components_by_shared_link(name_code_counts, workspace),
        ["node"],
    ).withColumn("component", coalesce("component", "node"))
    name_counts = components.groupBy("component", "node").agg(
        F.sum("count").alias("row_count")
    )
    code_counts = components.groupBy("component").agg(
        count_distinct("link").alias("group_codes")
    )
    groups = (
        name_counts.groupBy("component")
        .agg(
            most_frequent(col("node"), col("row_count")).alias("canonical_name"),
            count("*").alias("group_names"),
        )
        .join(code_counts, "component")
    )
    return lookup_join(name_counts, groups, ["component"]).select(
        col("node").alias("school_name"),
        "canonical_name",
        "row_count",
        "group_names",
        "group_codes",
    )
