"""Ordinary least squares regression, fitted with a single aggregation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scoreloom.sources.tables import read_parameters, save_parameters

_INTERCEPT = "(intercept)"


def held_out() -> Column:
    """Flag the 20% of students held out from training for model evaluation."""
    return col("student_key") % 5 == 0


@dataclass(frozen=True)
class LinearModel:
    """Linear model with coefficients keyed by column name; empty if there was no training data."""

    coefficients: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], label: str) -> "LinearModel":
        """Solve the normal equations, using the minimum-norm solution for collinear features."""
        terms = ["1", *features, label]
        pairs = list(combinations_with_replacement(range(len(terms)), 2))
        sums = df.selectExpr(
            *[f"sum(double({terms[a]}) * {terms[b]})" for a, b in pairs]
        ).first()
        if sums[0] is None:
            return cls({})
        # Centring with Fraction is exact, so a constant feature has a variance of exactly zero.
        products = np.empty((len(terms), len(terms)), dtype=object)
        for (a, b), value in zip(pairs, sums, strict=True):
            products[a, b] = products[b, a] = Fraction(value)
        means = products[0, 1:] / products[0, 0]
        covariance = (
            products[1:, 1:] / products[0, 0] - np.outer(means, means)
        ).astype(float)
        means = means.astype(float)

        stddev = np.sqrt(np.abs(np.diag(covariance)[:-1]))
        stddev[stddev == 0] = 1
        correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
        slopes = (
            np.linalg.lstsq(correlation, covariance[:-1, -1] / stddev, rcond=1e-12)[0]
            / stddev
        )
        intercept = float(means[-1] - slopes @ means[:-1])
        return cls(
            {_INTERCEPT: intercept, **dict(zip(features, slopes.tolist(), strict=True))}
        )

    def predict(self) -> Column:
        if not self.coefficients:
            return lit(None).cast("double")
        return sum(
            lit(coefficient) * (1 if term == _INTERCEPT else col(term))
            for term, coefficient in sorted(self.coefficients.items())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_parameters(
            spark, self.coefficients.items(), "term string, coefficient double", path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(dict(read_parameters(spark, path)))
