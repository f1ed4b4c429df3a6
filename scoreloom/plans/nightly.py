"""Nightly incremental load: validate, clean and load the files landed since the last run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    concat_ws,
    lit,
    lower,
    max_by,
    sort_array,
    transform,
    when,
)

from scoreloom.functions.feed import LOADED_COLUMNS, clean_feed, looks_cleaned
from scoreloom.functions.literals import collection_literal
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.latest import latest_per_key
from scoreloom.plans.cleanup import is_cleaned
from scoreloom.plans.journal import (
    JOURNAL_COLUMNS,
    LOADED_ROWS,
    latest_night,
    plan_nights,
)
from scoreloom.plans.load import ROW_COUNTS, MatchStrategy, quarantine_rows
from scoreloom.schema import FEED_COLUMNS
from scoreloom.sources.archive import Archive
from scoreloom.sources.landing import (
    Delivery,
    LandedDeliveries,
    Parser,
    list_deliveries,
    read_deliveries,
    get_stamped_deliveries,
)
from scoreloom.sources.store import Snapshot
from scoreloom.sources.tables import (
    open_model_store,
    open_or_create_model_store,
    create_local_table,
)
from scoreloom.sources.workspace import (
    Workspace,
    resolve_output_folder,
    save_table,
    run_concurrently,
)

DELIVERY_LOG = "delivery_log"

_OUTCOME_TYPES = {
    "version": "int",
    "delivery": "string",
    "file_date": "date",
    "stamp": "bigint",
    "digest": "bigint",
    "header_line": "string",
    "status": "string",
    "rows_loaded": "bigint",
    "rejected_lines": "bigint",
}


def run_nightly(
    spark: SparkSession,
    landing_dir: str,
    location: str,
    strategy: MatchStrategy,
    *,
    clean: bool = True,
    refuse_cleaned: bool = True,
) -> DataFrame:
    """Load the new deliveries of a landing folder into the model at `location`, in night order.

    A delivery is new if its content differs from the last one of its name. One that lands late
    takes its place among the loaded ones, so the model does not depend on the order of arrival.

    Returns one row per new delivery: its status ('loaded', 'bad_header', 'no_rows' or
    'already_cleaned') and the tables' row counts after it. A refused delivery changes nothing and
    does not hold up later ones. These rows are appended to the model's `delivery_log`, and refused
    lines to its `rejected_lines`, in the same atomic change as the tables.

    The cleanup job's output is not cleaned again. Other cleaned files are recognised by their
    values and refused, until a run with `clean=False` takes them as they are.
    """
    snapshot = open_model_store(spark, location)
    file_stamps = get_stamped_deliveries(
        spark, landing_dir, list_deliveries(spark, landing_dir)
    )
    clean = clean and not is_cleaned(spark, landing_dir)
    last_seen = _get_last_seen_deliveries(
        snapshot, retry_cleaned=not (clean and refuse_cleaned)
    )
    changed = lookup_join(
        file_stamps, last_seen, ["delivery", "stamp"], "anti", nulls_match=True
    )
    deliveries = sorted(map(Delivery._make, changed.collect()))
    if not deliveries:
        return _create_empty_outcomes(spark)

    with Workspace(spark) as workspace:
        landed = read_deliveries(
            workspace, landing_dir, deliveries, build_feed_parser(clean=clean)
        )
        outcomes = _build_outcomes(
            landed.deliveries, last_seen, snapshot, clean and refuse_cleaned
        )
        return _load_deliveries(snapshot, landed, outcomes, strategy, workspace)


def build_feed_parser(*, clean: bool) -> Parser:
    """Build a parser that maps fields to the 61 feed columns by header name, null if missing.

    Each loaded column must appear exactly once in the header, in any order and case. Other
    columns may vary.
    """

    def get_column_positions(header: Column) -> Column:
        header_names = transform(header, lambda name: lower(name))
        required = collection_literal(list(LOADED_COLUMNS), "array<string>")
        found = F.filter(header_names, lambda name: array_contains(required, name))
        columns = collection_literal(list(FEED_COLUMNS), "array<string>")
        positions = transform(
            columns, lambda name: array_position(header_names, name).cast("int") - 1
        )
        return when(sort_array(found) == sort_array(required), positions)

    def parse(lines: DataFrame) -> DataFrame:
        column_exprs = [
            f"get(cells, layout[{i}]) AS {name}" for i, name in enumerate(FEED_COLUMNS)
        ]
        rows = lines.selectExpr("* EXCEPT (cells, layout)", *column_exprs)
        rows = rows.withColumn("looks_cleaned", looks_cleaned())
        return clean_feed(rows) if clean else rows

    return Parser(get_column_positions, parse)


def _create_empty_outcomes(spark: SparkSession) -> DataFrame:
    types = _OUTCOME_TYPES | dict.fromkeys(ROW_COUNTS, "bigint")
    return create_local_table(spark, [], ", ".join(map(" ".join, types.items())))


def _get_last_seen_deliveries(snapshot: Snapshot, *, retry_cleaned: bool) -> DataFrame:
    """Return the most recently logged stamp and digest for each delivery name."""
    log = (
        snapshot.table(DELIVERY_LOG)
        if DELIVERY_LOG in snapshot
        else _create_empty_outcomes(snapshot.spark)
    )
    last_status = max_by("status", when(col("status") != "unchanged", col("version")))
    latest = latest_per_key(
        log, ["delivery"], ["version"], ["stamp", "digest"], verdict=last_status
    )
    latest = (
        latest.filter(col("verdict") != "already_cleaned") if retry_cleaned else latest
    )
    return latest.select("delivery", "stamp", col("digest").alias("last_digest"))


def _delivery_sort_key(snapshot: Snapshot) -> Column:
    """Build a sort key from date, name and version, so corrections sort after the original."""
    version = lit(f"{snapshot.version + 1:08d}")
    return concat_ws("\t", col("file_date").cast("string"), "delivery", version)


def _build_outcomes(
    deliveries: DataFrame,
    last_seen: DataFrame,
    snapshot: Snapshot,
    refuse_cleaned: bool,
) -> DataFrame:
    status = (
        when(col("digest") == col("last_digest"), "unchanged")
        .when(~col("accepted"), "bad_header")
        .when(col("usable_lines") == 0, "no_rows")
        .when(col("already_cleaned") & refuse_cleaned, "already_cleaned")
        .otherwise("loaded")
    )
    outcome_columns = {
        "night": _delivery_sort_key(snapshot),
        "version": lit(snapshot.version + 1),
        "status": status,
        "rows_loaded": when(status == "loaded", col("usable_lines")).otherwise(0),
    }
    joined = deliveries.join(last_seen.drop("stamp"), "delivery", "left")
    return joined.withColumns(outcome_columns).select("night", *_OUTCOME_TYPES)


def _load_deliveries(
    snapshot: Snapshot,
    landed: LandedDeliveries,
    outcomes: DataFrame,
    strategy: MatchStrategy,
    workspace: Workspace,
) -> DataFrame:
    """Load and publish the deliveries. Unchanged ones are logged too, to avoid rereading them."""
    statuses = outcomes.select("delivery", "night", "status").collect()
    unchanged = [row.delivery for row in statuses if row.status == "unchanged"]
    if len(unchanged) == len(statuses):
        return _create_empty_outcomes(snapshot.spark)
    nights = [row.night for row in statuses if row.status == "loaded"]
    skipped = [row.delivery for row in statuses if row.status != "loaded"]
    valid_rows = landed.usable.filter(~col("delivery").isin(skipped))
    rows = valid_rows.withColumn("night", _delivery_sort_key(snapshot)).select(
        *JOURNAL_COLUMNS
    )

    plan = plan_nights(snapshot, rows, nights, strategy, workspace)
    audit_tables = {
        LOADED_ROWS: rows,
        DELIVERY_LOG: plan.with_counts(outcomes, ROW_COUNTS).drop("night"),
        "rejected_lines": landed.rejected.filter(~col("delivery").isin(unchanged)),
        **quarantine_rows(
            valid_rows.select("row_id", "file_date", *FEED_COLUMNS), strategy
        ),
    }
    draft = plan.write(snapshot, append=audit_tables)
    published = draft.publish(latest_night=latest_night(snapshot, *nights))
    return published.last_appended(DELIVERY_LOG).filter(col("status") != "unchanged")


def nightly_run_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived files, run the nightly load on them and return each file's outcome."""
    output = resolve_output_folder(spark, "nightly_run_from_files", output)
    landing_dir = f"{output}/landing"
    location = f"{output}/model"
    open_or_create_model_store(spark, location, data_dir)
    archive = Archive(spark, data_dir)
    archive.restore(landing_dir)
    outcomes = run_nightly(
        spark, landing_dir, location, MatchStrategy.EITHER_KEY, refuse_cleaned=False
    )
    return archive.with_file_ids(outcomes).select(
        "file_id", "status", "rows_loaded", *ROW_COUNTS
    )


def feed_file_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived files and stage their valid lines in one table with the feed schema."""
    output = resolve_output_folder(spark, "feed_file_import", output)
    archive = Archive(spark, data_dir)
    landing_dir = f"{output}/landing"
    archive.restore(landing_dir)
    with Workspace(spark) as workspace:
        deliveries = list_deliveries(spark, landing_dir)
        landed = read_deliveries(
            workspace, landing_dir, deliveries, build_feed_parser(clean=False)
        )
        rows = archive.with_line_ids(landed.usable).select(
            "line_id", "file_id", *FEED_COLUMNS
        )
        return run_concurrently(
            spark,
            lambda: save_table(rows, f"{output}/feed_rows"),
            lambda: save_table(landed.rejected, f"{output}/rejected_lines"),
        )[0]
