"""Profile feed values and audit how cleaning and type conversion affect them.

Every check starts by computing value counts per column, so rules are evaluated once per distinct
value instead of once per cell.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    posexplode,
    struct,
    trim,
    when,
)

from scoreloom.functions.codes import flag
from scoreloom.functions.dates import (
    ISO_DATE,
    ISO_MONTH,
    parse_date,
    real_date,
    parse_iso_month,
)
from scoreloom.functions.feed import CODE_LISTS, DATE_CLEANERS
from scoreloom.functions.literals import collection_literal
from scoreloom.functions.text import MISSING_MARKER, is_blank, is_missing, stripped
from scoreloom.operators.latest import most_frequent
from scoreloom.schema import FEED_COLUMNS, FIELDS, FieldKind
from scoreloom.sources.tables import read_table, create_local_table, union_all


def _value_counts(
    feed: DataFrame, columns: Iterable[str], *group_keys: str
) -> DataFrame:
    """Count occurrences as `cells`, grouped by `group_keys`, `column_name` and `value`."""
    columns = list(columns)
    column_name = collection_literal(columns, "array<string>")[col("position")]
    return (
        feed.select(*group_keys, posexplode(array(*columns)).alias("position", "value"))
        .groupBy(*group_keys, "position", "value")
        .agg(count("*").alias("cells"))
        .select(*group_keys, column_name.alias("column_name"), "value", "cells")
    )


def _count_cells_where(condition: Column) -> Column:
    return F.sum(when(condition, col("cells")).otherwise(0))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column per file date: missing and distinct counts, mode and max length."""
    value = col("value")
    value_counts = (
        _value_counts(
            read_table(spark, data_dir, "feed_raw"), FEED_COLUMNS, "file_date"
        )
        .fillna("", "value")
        .groupBy("file_date", "column_name", trim(value).alias("value"))
        .agg(F.sum("cells").alias("cells"), F.max(length(value)).alias("length"))
    )
    is_populated = ~value.isin("", MISSING_MARKER)
    return value_counts.groupBy("file_date", "column_name").agg(
        F.sum("cells").alias("row_count"),
        _count_cells_where(value == "").alias("blank_cells"),
        _count_cells_where(value == MISSING_MARKER).alias("marker_cells"),
        count_if(is_populated).alias("distinct_values"),
        most_frequent(when(is_populated, value), col("cells")).alias("top_value"),
        F.max(when(is_populated, col("cells")).otherwise(0)).alias("top_count"),
        F.max("length").alias("max_length"),
    )


def detect_date_format(value: Column) -> Column:
    """Return the format label of a stripped date string."""
    separator = when(value.contains("/"), "/").otherwise("-")
    year_format = when(value.rlike(r"[0-9]{4}\z"), "Y").otherwise("y")
    return (
        when(is_missing(value), "missing")
        .when(real_date(value).isNotNull(), "iso_date")
        .when(parse_iso_month(value).isNotNull(), "iso_month")
        .when(value.rlike(ISO_DATE) | value.rlike(ISO_MONTH), "iso_impossible")
        .when(parse_date(value).isNull(), "unparsed")
        .when(value.rlike(r"\A[0-9]{4}-.*-"), "Y-m-d")
        .when(value.rlike(r"\A[0-9]{4}"), "Y-m")
        .otherwise(concat(lit("m"), separator, lit("d"), separator, year_format))
    )


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each date format per file date and date column, with an example value."""
    value = col("value")
    return (
        _value_counts(
            read_table(spark, data_dir, "feed_raw"), DATE_CLEANERS, "file_date"
        )
        .withColumn("value", stripped(value))
        .groupBy(
            "file_date", "column_name", detect_date_format(value).alias("spelling")
        )
        .agg(
            F.sum("cells").alias("cell_count"),
            F.min(when(~is_missing(value), value)).alias("least_value"),
        )
    )


def code_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw code's cleaned value; `defaulted` flags codes that are silently dropped."""
    raw_value = col("raw_value")
    mappings = []
    for codes in dict.fromkeys(CODE_LISTS.values()):
        columns = [
            column
            for column, column_codes in CODE_LISTS.items()
            if column_codes is codes
        ]
        mapping = struct(
            codes.clean(raw_value).alias("cleaned_value"),
            (codes.recognise(raw_value).isNull() & ~is_missing(raw_value)).alias(
                "defaulted"
            ),
        )
        mappings.append(when(col("column_name").isin(columns), mapping))
    stat_columns = ["cell_count", "first_file_date", "last_file_date"]
    return (
        _value_counts(read_table(spark, data_dir, "feed_raw"), CODE_LISTS, "file_date")
        .groupBy("column_name", stripped("value"))
        .agg(F.sum("cells"), F.min("file_date"), F.max("file_date"))
        .toDF("column_name", "raw_value", *stat_columns)
        .withColumn("outcome", coalesce(*mappings))
        .select("column_name", "raw_value", "outcome.*", *stat_columns)
    )


def conversion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged values per converted column that the load's lenient parsing would distort."""
    value = col("value")
    column = col("column_name")
    integer_columns, real_columns, flag_columns = (
        [field.source for field in FIELDS.values() if field.kind is kind]
        for kind in (FieldKind.INTEGER, FieldKind.REAL, FieldKind.FLAG)
    )
    date_columns = ["birth_date", "latest_sat_date"]
    kind = (
        when(column.isin(flag_columns), "flag")
        .when(column.isin(date_columns), "date")
        .otherwise("number")
    )
    is_clean = (
        when(
            column.isin(integer_columns),
            trim(value).rlike(r"\A[+-]?[0-9]{1,9}(\.0+)?\z"),
        )
        .when(
            column.isin(real_columns),
            trim(value).rlike(r"\A[+-]?[0-9]{1,9}(\.[0-9]+)?\z"),
        )
        .when(column.isin(flag_columns), flag(value).isNotNull())
        .otherwise(real_date(value).isNotNull())
    )
    state = when(is_blank(value), "blank").when(is_clean, "clean").otherwise("suspect")
    suspect_value = when(col("state") == "suspect", value)
    converted_columns = [*integer_columns, *real_columns, *flag_columns, *date_columns]
    value_counts = _value_counts(
        read_table(spark, data_dir, "feed_staged"), converted_columns
    )
    zero_counts = create_local_table(
        spark,
        [(name, 0) for name in converted_columns],
        "column_name string, cells int",
    )
    return (
        union_all([value_counts, zero_counts])
        .withColumn("state", state)
        .groupBy("column_name", kind.alias("kind"))
        .agg(
            *[
                _count_cells_where(col("state") == state_name).alias(
                    f"{state_name}_cells"
                )
                for state_name in ("blank", "clean", "suspect")
            ],
            most_frequent(suspect_value, col("cells")).alias("top_suspect_value"),
        )
    )
