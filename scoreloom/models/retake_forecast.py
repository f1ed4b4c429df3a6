"""Forecast the probability that a student scores at least 1200 on a second sitting."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, get, isnotnull, isnull

from scoreloom.functions.literals import collection_literal
from scoreloom.models.linear import held_out
from scoreloom.reports.retakes import get_numbered_sittings
from scoreloom.schema import TOTAL_SCALE
from scoreloom.sources.tables import (
    read_model,
    read_parameters,
    save_parameters,
    table_path,
)
from scoreloom.sources.workspace import Workspace, resolve_output_folder, save_table

TARGET_TOTAL = 1200

_TOTALS = np.arange(TOTAL_SCALE[0], TOTAL_SCALE[1] + 1)
# Ridge penalties: weak on the overall curve and stronger on the 100-point band offsets, so a band
# deviates from the curve only when the data supports it.
_CURVE_L2_PENALTY = 0.01
_BAND_L2_PENALTY = 1.0


@dataclass(frozen=True)
class RetakeForecast:
    """Success probability for each possible first total; empty if there was no training data."""

    chances: list[float]

    @classmethod
    def fit(cls, students: DataFrame) -> "RetakeForecast":
        """Fit a logistic regression on `first_total`, with an offset per 100-point band.

        The likelihood depends only on the counts per total, so Spark scans the students once
        and the fit uses at most 1,201 rows.
        """
        counts = students.groupBy("first_total").agg(
            count("*"), count_if("reached_1200")
        )
        trials, successes = np.zeros((2, len(_TOTALS)))
        for total, *row_counts in counts.collect():
            trials[total - _TOTALS[0]], successes[total - _TOTALS[0]] = row_counts
        if not trials.any():
            return cls([])
        bands = _TOTALS[:, None] // 100 == np.unique(_TOTALS // 100)
        design = np.column_stack(
            [np.ones(len(_TOTALS)), (_TOTALS - TARGET_TOTAL) / 100, bands]
        )
        penalty = np.array(
            [_CURVE_L2_PENALTY] * 2 + [_BAND_L2_PENALTY] * bands.shape[1]
        )
        return cls(
            _sigmoid(
                design @ _fit_logistic(design, trials, successes, penalty)
            ).tolist()
        )

    def chance(self, first_total: Column) -> Column:
        return get(
            collection_literal(self.chances, "array<double>"),
            first_total - TOTAL_SCALE[0],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        rows = enumerate(self.chances, TOTAL_SCALE[0])
        save_parameters(spark, rows, "first_total int, chance double", path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RetakeForecast":
        return cls([probability for _, probability in read_parameters(spark, path)])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            trials @ np.logaddexp(0, log_odds)
            - successes @ log_odds
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (trials * probs - successes) + penalty * weights
        hessian = (design.T * (trials * probs * (1 - probs))) @ design + np.diag(
            penalty
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def retake_threshold_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the forecast model on retakers, save it, and return a prediction for every student."""
    output = resolve_output_folder(spark, "retake_forecast", output)
    with Workspace(spark) as workspace:
        students = workspace.save(
            get_numbered_sittings(read_model(spark, data_dir).scores)
            .filter(isnull("previous_total"))
            .select(
                "student_key",
                col("total_score").alias("first_total"),
                (col("next_total") >= TARGET_TOTAL).alias("reached_1200"),
                held_out().alias("held_out"),
            )
        )
        train_df = students.filter(~col("held_out") & isnotnull("reached_1200"))
        forecast = RetakeForecast.fit(train_df)
        forecast.save(spark, table_path(output, "chances"))
        predictions = students.withColumn("chance", forecast.chance(col("first_total")))
        return save_table(predictions, table_path(output, "forecasts"))
