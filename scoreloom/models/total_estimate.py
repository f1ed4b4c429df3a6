"""Estimate the total score from the seven skill subscores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, when

from scoreloom.functions.numbers import null_if_out_of_range
from scoreloom.models.linear import LinearModel, held_out
from scoreloom.schema import SKILL_SCALE, SKILLS, TOTAL_SCALE, names
from scoreloom.sources.tables import read_model, table_path
from scoreloom.sources.workspace import resolve_output_folder


def has_valid_skill_scores() -> Column:
    """Check that all seven skill subscores are within the valid range."""
    low, high = SKILL_SCALE
    return expr(
        " AND ".join(f"{skill} BETWEEN {low} AND {high}" for skill in names(SKILLS))
    )


def estimated_total(model: LinearModel) -> Column:
    """Return the model's prediction for a score row, clamped to the valid total score range."""
    low, high = map(float, TOTAL_SCALE)
    estimate = model.predict()
    return when(estimate < low, low).when(estimate > high, high).otherwise(estimate)


def missing_total_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the model, then estimate the total for every row with seven valid subscores."""
    scores = (
        read_model(spark, data_dir)
        .scores.filter(has_valid_skill_scores())
        .withColumns(
            {
                "held_out": held_out(),
                "known_total": null_if_out_of_range(col("total_score"), TOTAL_SCALE),
            }
        )
    )
    train_df = scores.filter(~col("held_out") & isnotnull("known_total"))
    model = LinearModel.fit(train_df, names(SKILLS), "known_total")
    model.save(
        spark,
        table_path(
            resolve_output_folder(spark, "total_estimate", output), "coefficients"
        ),
    )
    return scores.select(
        "score_key",
        "held_out",
        "known_total",
        estimated_total(model).alias("estimated_total"),
    )
