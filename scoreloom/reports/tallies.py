"""Additive student aggregates and the metrics derived from them.

Reports first pre-aggregate counts and sums by the stored dimension codes. School names and
race/ethnicity labels are joined onto that small result, which is then rolled up to coarser grains.
Only the first step processes student-level rows, so a large school cannot skew later steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from scoreloom.functions.numbers import (
    widen_integer,
    leading_code,
    percentage,
    safe_divide,
)
from scoreloom.operators.joins import lookup_join
from scoreloom.schema import UNKNOWN
from scoreloom.sources.tables import Model

SCHOOL_COHORT_KEYS = ("school_name", "cohort_year")

_LABEL_SOURCE_COLUMNS = {
    "school_name": "school_id",
    "race_ethnicity": "aggregate_race_ethnicity",
}

# Output column name for the mean of each measure.
AVERAGE_NAMES = {
    "total_score": "avg_total_score",
    "ebrw_score": "avg_ebrw_score",
    "math_section_score": "avg_math_score",
    "reading_test_score": "avg_reading_score",
    "writing_language_score": "avg_writing_language_score",
    "math_test_score": "avg_math_test_score",
}


def with_race_label(
    df: DataFrame, race_codes: DataFrame, code: Column, output_col: str
) -> DataFrame:
    """Look up the label for a race/ethnicity `code` and add it as `output_col`."""
    return (
        lookup_join(
            df.withColumn("race_code", code.cast("bigint")), race_codes, ["race_code"]
        )
        .withColumn(output_col, coalesce("race_label", lit(UNKNOWN)))
        .drop("race_code", "race_label")
    )


def with_labels(model: Model, df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Add `school_name` and `race_ethnicity` to rows with demographics, if listed in `dimensions`."""
    if "school_name" in dimensions:
        df = lookup_join(df, model.schools, ["school_id"])
    if "race_ethnicity" in dimensions:
        code = leading_code("aggregate_race_ethnicity")
        df = with_race_label(df, model.race_codes, code, "race_ethnicity")
    return df


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def roll_up_aggregates(grouped: GroupedData, sum_cols: Sequence[str]) -> DataFrame:
    """Roll up additive aggregates to a coarser grain."""
    return grouped.agg(*[F.sum(name).alias(name) for name in sum_cols])


def aggregate_students(
    model: Model,
    students: DataFrame,
    group_cols: Sequence[str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Compute additive aggregates per group of students.

    `group_cols` may include the label columns `school_name` and `race_ethnicity`.
    """
    source_cols = [
        _LABEL_SOURCE_COLUMNS.get(dimension, dimension) for dimension in group_cols
    ]
    pre_aggregated = students.groupBy(*source_cols).agg(*alias_columns(aggregates))
    if source_cols == list(group_cols):
        return pre_aggregated
    return roll_up_aggregates(
        with_labels(model, pre_aggregated, group_cols).groupBy(*group_cols),
        list(aggregates),
    )


@dataclass(frozen=True)
class Scorecard:
    """A group's student count, means and threshold percentages, derived from additive aggregates."""

    measures: Sequence[str] = ("total_score",)
    thresholds: Sequence[int] = ()
    decimals: int | None = None

    def sums(self) -> dict[str, Column]:
        aggregates = {"students": F.count("*")}
        for measure in self.measures:
            aggregates[f"{measure}_sum"] = F.sum(measure)
            aggregates[f"{measure}_count"] = F.count(measure)
        for threshold in self.thresholds:
            aggregates[f"reached_{threshold}"] = count_if(
                col("total_score") >= threshold
            )
        return aggregates

    def figures(self) -> list[Column]:
        """Return the report's metric columns, derived from the aggregates in `sums`."""
        metrics = {
            AVERAGE_NAMES[m]: safe_divide(f"{m}_sum", f"{m}_count")
            for m in self.measures
        }
        for threshold in self.thresholds:
            metrics[f"pct_{threshold}_or_above"] = percentage(
                f"reached_{threshold}", "students"
            )
        if self.decimals is not None:
            metrics = {
                name: F.round(value, self.decimals) for name, value in metrics.items()
            }
        return alias_columns({"students_assessed": col("students"), **metrics})


@dataclass(frozen=True)
class Moments:
    """The count, sum and sum of squares of a group's total scores.

    All three are exact integers, so floating-point error cannot make a zero variance non-zero.
    """

    count: Column
    total: Column
    squares: Column

    @staticmethod
    def sums(prefix: str, value: Column) -> dict[str, Column]:
        """Return the aggregate expressions for `value`, named as `of(prefix)` expects."""
        square = (value.cast("bigint") * value).cast("decimal(19, 0)")
        return {
            f"{prefix}_count": F.count(value),
            f"{prefix}_sum": F.sum(value),
            f"{prefix}_squares": F.sum(square),
        }

    @classmethod
    def of(cls, prefix: str) -> "Moments":
        return cls(
            col(f"{prefix}_count"), col(f"{prefix}_sum"), col(f"{prefix}_squares")
        )

    def over(self, window) -> "Moments":
        """Return the combined moments of all groups in the window."""
        return Moments(
            *(
                F.sum(column).over(window)
                for column in (self.count, self.total, self.squares)
            )
        )

    def __sub__(self, part: "Moments") -> "Moments":
        return Moments(
            self.count - part.count,
            self.total - part.total,
            self.squares - part.squares,
        )

    def mean(self) -> Column:
        return safe_divide(self.total, self.count)

    def gap_to(self, other: "Moments") -> Column:
        """Return this mean minus `other`'s, using a common denominator to avoid cancellation."""
        numerator = (
            widen_integer(self.total) * other.count
            - widen_integer(other.total) * self.count
        )
        return safe_divide(numerator, widen_integer(self.count) * other.count)

    def squared_deviations(self) -> Column:
        return safe_divide(
            widen_integer(self.squares) * self.count
            - widen_integer(self.total) * self.total,
            self.count,
        )

    def variance(self) -> Column:
        """Return the sample variance, or null for a group of one."""
        return safe_divide(self.squared_deviations(), self.count - 1)
