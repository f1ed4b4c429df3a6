"""School value added: retakers' actual totals minus the totals predicted from their first sitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, max_by, min_by

from scoreloom.functions.numbers import snap_to_zero
from scoreloom.models.linear import LinearModel
from scoreloom.reports.retakes import get_sittings
from scoreloom.sources.tables import Model, read_model, table_path
from scoreloom.sources.workspace import Workspace, resolve_output_folder, save_table

_FEATURES = ("first_total", "days_between")


def _get_retakers(model: Model) -> DataFrame:
    return (
        get_sittings(model.scores)
        .groupBy("student_key")
        .agg(
            min_by("total_score", "test_date").alias("first_total"),
            max_by("total_score", "test_date").alias("last_total"),
            datediff(F.max("test_date"), F.min("test_date")).alias("days_between"),
        )
        .filter(col("days_between") > 0)
        .join(model.demographics, "student_key")
        .select("school_id", *_FEATURES, "last_total")
    )


def school_value_added(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Regress the last total on the first and the days between; return mean residuals by school."""
    output = resolve_output_folder(spark, "school_value_added", output)
    with Workspace(spark) as workspace:
        retakers = workspace.save(_get_retakers(read_model(spark, data_dir)))
        model = LinearModel.fit(retakers, _FEATURES, "last_total")
        model.save(spark, table_path(output, "coefficients"))
        return save_table(
            _compute_mean_residuals(retakers, model), table_path(output, "value_added")
        )


def _compute_mean_residuals(retakers: DataFrame, model: LinearModel) -> DataFrame:
    # The model is linear, so the mean prediction equals the prediction at the feature means.
    school_means = retakers.groupBy("school_id").agg(
        count("*").alias("retakers"),
        *[avg(column).alias(column) for column in (*_FEATURES, "last_total")],
    )
    return school_means.select(
        "school_id",
        "retakers",
        col("last_total").alias("avg_last_total"),
        model.predict().alias("avg_expected_total"),
        snap_to_zero(col("last_total") - model.predict(), 1e-6).alias("value_added"),
    )
