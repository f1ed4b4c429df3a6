"""Two-way ridge regression that adjusts school means for test date difficulty.

The number of schools is unbounded, but the number of dates is limited by the calendar. Given the
date effects, each school effect has a closed form, so the schools are eliminated and only the date
system is solved, using conjugate gradients. Each iteration is one Spark pass over a row per school,
and only vectors with one entry per date are collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
)

from scoreloom.functions.literals import collection_literal
from scoreloom.operators.joins import lookup_join
from scoreloom.reports.retakes import get_sittings
from scoreloom.sources.tables import Model, read_model, create_local_table, table_path
from scoreloom.sources.workspace import Workspace, resolve_output_folder, save_table

# Shrinks each effect toward zero, equivalent to adding this many sittings at the overall mean.
RIDGE_PENALTY = 10
# The solver stops when no date's scaled residual exceeds this value, in score points.
CONVERGENCE_TOLERANCE = 1e-10

_RESULT_SCHEMA = (
    "factor string, factor_value string, sittings bigint, adjusted_mean double"
)


def adjusted_means(model: Model, workspace: Workspace) -> DataFrame:
    """Return the sitting count and adjusted mean (overall mean + effect) per school and per date."""
    school_date_totals = workspace.save(
        get_sittings(model.scores)
        .join(model.demographics, "student_key")
        .groupBy("school_id", col("test_date").cast("string").alias("date"))
        .agg(count("*").alias("n"), F.sum("total_score").alias("points"))
    )
    spark = school_date_totals.sparkSession
    date_totals = sorted(
        school_date_totals.groupBy("date").agg(F.sum("n"), F.sum("points")).collect()
    )
    if not date_totals:
        return create_local_table(spark, [], _RESULT_SCHEMA)
    dates, counts, score_sums = zip(*date_totals, strict=True)
    mean = sum(score_sums) / sum(counts)

    schools = workspace.save(
        lookup_join(
            school_date_totals,
            create_local_table(spark, enumerate(dates), "day int, date string"),
            ["date"],
        )
        .groupBy("school_id")
        .agg(
            collect_list(struct("day", "n")).alias("days"),
            F.sum("n").alias("sittings"),
            (F.sum("points") - F.sum("n") * mean).alias("surplus"),
        )
    )
    weights = np.array(counts) + RIDGE_PENALTY
    centred_sums = np.array(score_sums) - np.array(counts) * mean
    date_effects = _solve_conjugate_gradient(
        lambda vector: weights * vector
        - _sum_school_effects_by_date(schools, _sum_over_school_dates(vector)),
        target=centred_sums - _sum_school_effects_by_date(schools, col("surplus")),
        diagonal=weights,
    )

    school_effect = _regularised_school_effect(
        col("surplus") - _sum_over_school_dates(date_effects)
    )
    date_rows = [
        ("date", *row)
        for row in zip(dates, counts, (mean + date_effects).tolist(), strict=True)
    ]
    return create_local_table(spark, date_rows, _RESULT_SCHEMA).union(
        schools.select(lit("school"), "school_id", "sittings", mean + school_effect)
    )


def _sum_over_school_dates(date_values: np.ndarray) -> Column:
    """Sum the per-date values, weighted by the school's sitting count on each date."""
    values = collection_literal(date_values.tolist(), "array<double>")
    return aggregate("days", lit(0.0), lambda acc, x: acc + x.n * values[x.day])


def _regularised_school_effect(residual_sum: Column) -> Column:
    return residual_sum / (col("sittings") + RIDGE_PENALTY)


def _sum_school_effects_by_date(schools: DataFrame, residual_sum: Column) -> np.ndarray:
    """Sum the school effects derived from `residual_sum` by date, weighted by sitting count."""
    effects_by_date = (
        schools.withColumn("effect", _regularised_school_effect(residual_sum))
        .select("effect", inline("days"))
        .groupBy("day")
        .agg(F.sum(col("n") * col("effect")))
    )
    return np.array([effect_sum for _, effect_sum in sorted(effects_by_date.collect())])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    solution, residual = np.zeros(len(target)), target
    direction = scaled_residual = residual / diagonal
    while np.abs(scaled_residual).max() > CONVERGENCE_TOLERANCE:
        product = matvec(direction)
        residual_dot = residual @ scaled_residual
        step_size = residual_dot / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        scaled_residual = residual / diagonal
        direction = (
            scaled_residual + (residual @ scaled_residual) / residual_dot * direction
        )
    return solution


def school_and_date_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save adjusted mean totals per school and date, shrinking small groups toward the overall mean."""
    path = table_path(
        resolve_output_folder(spark, "school_and_date_effects", output),
        "adjusted_means",
    )
    with Workspace(spark) as workspace:
        return save_table(adjusted_means(read_model(spark, data_dir), workspace), path)
