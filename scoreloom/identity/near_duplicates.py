"""Find near-duplicate students: same birth date and names within an edit distance of one.

Blocking on birth date alone is quadratic, and a placeholder date may cover a large part of the
table. Two names are one edit apart if and only if deleting a character from one gives the other,
or deleting the same position from both makes them equal. Joining on these deletion variants
finds exactly the matching pairs, so the cost scales only with the size of the input and the
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    pmod,
    sequence,
    when,
    xxhash64,
)

from scoreloom.operators.joins import lookup_join
from scoreloom.sources.tables import read_model, table_path
from scoreloom.sources.workspace import Workspace, resolve_output_folder, save_table

# Frequent spellings are salted to avoid join skew, with one salt value per this many ids.
IDS_PER_SALT = 256


def near_duplicate_pairs(students_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Find pairs of similar names, then expand them to id pairs and student pairs."""
    normalised_df = workspace.save(
        students_df.dropna(subset=["birth_date", "first_name", "last_name"])
        .select(
            col("student_key").alias("key"),
            "birth_date",
            lower("first_name").alias("first"),
            lower("last_name").alias("last"),
            # Rows sharing an id are the same person; a row without an id is its own entity.
            coalesce(
                concat(lit("id "), "cb_id"), concat(lit("key "), "student_key")
            ).alias("holder"),
        )
        .withColumn("spelling", xxhash64("birth_date", "first", "last"))
    )
    pairs_df = _expand_to_id_pairs(
        _find_similar_name_pairs(normalised_df), normalised_df
    )
    for side in ("left", "right"):
        join_keys = [f"{side}_spelling", f"{side}_holder"]
        pairs_df = lookup_join(
            pairs_df, _prefix_columns(normalised_df, side), join_keys, "inner"
        )

    distance = levenshtein("left_first", "right_first") + levenshtein(
        "left_last", "right_last"
    )
    # The join keys are hashes, so check the actual values to rule out collisions.
    is_near_duplicate = equal_null("left_birth_date", "right_birth_date") & (
        distance <= 1
    )
    return pairs_df.filter(is_near_duplicate).select(
        least("left_key", "right_key").alias("left_key"),
        greatest("left_key", "right_key").alias("right_key"),
        col("left_birth_date").alias("birth_date"),
        distance.alias("name_distance"),
    )


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*[f"{prefix}_{column}" for column in df.columns])


def _find_similar_name_pairs(students_df: DataFrame) -> DataFrame:
    """Return unordered spelling pairs one edit apart, plus self-pairs for shared spellings."""
    spellings_df = students_df.groupBy("spelling", "birth_date", "first", "last").agg(
        (F.min("holder") != F.max("holder")).alias("shared")
    )
    name = col("name")
    deleted_pos = col("dropped")
    variant = when(deleted_pos == 0, name).otherwise(
        overlay(name, lit(""), deleted_pos, 1)
    )
    unpivot_expr = "stack(2, 1, first, last, 2, last, first) AS (edited, name, other)"
    variant_hash = xxhash64("birth_date", "edited", "other", variant)
    variants_df = (
        spellings_df.selectExpr("*", unpivot_expr)
        .withColumn("dropped", explode(sequence(lit(0), length(name))))
        .select("spelling", "dropped", variant_hash.alias("form"))
    )
    is_single_edit = equal_null("left_dropped", "right_dropped") | (
        least("left_dropped", "right_dropped") == 0
    )
    # Force a sort-merge join: size estimates ignore explode, so Spark would broadcast too readily.
    left_df = _prefix_columns(variants_df, "left").hint("merge")
    right_df = _prefix_columns(variants_df, "right")
    similar_pairs_df = left_df.join(
        right_df, left_df["left_form"] == right_df["right_form"]
    ).filter(is_single_edit & (col("left_spelling") < col("right_spelling")))
    self_pairs_df = spellings_df.filter("shared").select("spelling", "spelling")
    return (
        similar_pairs_df.select("left_spelling", "right_spelling")
        .union(self_pairs_df)
        .distinct()
    )


def _expand_to_id_pairs(
    spelling_pairs_df: DataFrame, students_df: DataFrame
) -> DataFrame:
    """Expand spelling pairs to id pairs, so rows of the same student are never compared."""
    ids_df = students_df.select("spelling", "holder").distinct()
    skewed_keys_df = (
        ids_df.groupBy(col("spelling").alias("right_spelling"))
        .agg(ceil(count("*") / IDS_PER_SALT).alias("salts"))
        .filter(col("salts") > 1)
    )
    left_df = lookup_join(spelling_pairs_df, skewed_keys_df, ["right_spelling"])
    left_df = lookup_join(
        left_df, _prefix_columns(ids_df, "left"), ["left_spelling"], "inner"
    )
    right_df = lookup_join(
        _prefix_columns(ids_df, "right"), skewed_keys_df, ["right_spelling"]
    )
    n_salts = coalesce("salts", lit(1))
    pairs_df = lookup_join(
        left_df.withColumn("salt", explode(sequence(lit(0), n_salts - 1))),
        right_df.withColumn("salt", pmod(F.hash("right_holder"), n_salts)),
        ["right_spelling", "salt"],
        "inner",
    )
    # A spelling paired with itself yields each id pair in both orders, so keep only one.
    left_id = col("left_holder")
    right_id = col("right_holder")
    is_same_spelling = equal_null("left_spelling", "right_spelling")
    return pairs_df.filter(
        when(is_same_spelling, left_id < right_id).otherwise(left_id != right_id)
    )


def near_duplicate_students(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return all near-duplicate pairs of stored students that do not share an id."""
    path = table_path(
        resolve_output_folder(spark, "near_duplicate_students", output), "pairs"
    )
    students_df = read_model(spark, data_dir).students
    with Workspace(spark) as workspace:
        return save_table(near_duplicate_pairs(students_df, workspace), path)
