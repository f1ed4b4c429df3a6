"""Plan the deletes and inserts that load cleaned feed rows into the stored model.

Each nightly batch (a "night") replaces students in full: matched students are deleted along with
their demographics and scores, and the batch's students are inserted. A student record is therefore
valid until the next night that contains one of its keys. This can be computed for any number of
nights at once, regardless of arrival order, so a backlog takes one pass and a late-arriving batch
needs no rollback.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    struct,
    when,
)

from scoreloom.functions.feed import LOADED_COLUMNS, has_result, to_stored_columns
from scoreloom.functions.text import is_blank, trimmed
from scoreloom.operators.either_key import match_on_each_key, over_any_key
from scoreloom.operators.joins import lookup_join, shuffle_join
from scoreloom.operators.latest import latest_per_key
from scoreloom.operators.ranking import slot_in_group
from scoreloom.operators.upsert import upsert, exclude_keys
from scoreloom.plans.keys import KeySpace
from scoreloom.schema import (
    DEMOGRAPHIC_FIELDS,
    SCORE_FIELDS,
    STUDENT_FIELDS,
    names,
    sources,
)
from scoreloom.sources.store import Snapshot
from scoreloom.sources.tables import Model, union_all
from scoreloom.sources.workspace import Workspace, run_concurrently

# The latest row within a night has the greatest test date as a string; the last row breaks ties.
RECENCY_ORDER = ("assessment_date", "row_id")

STUDENT_TABLES = ("students", "demographics", "scores")
# Key tables for soft-deleted students (rows still on disk) and students merged into another.
DELETED_STUDENTS = "deleted_students"
MERGED_STUDENTS = "merged_students"

# Maps each count's label to a model table and a SQL predicate selecting the rows to count.
CountSpecs = Mapping[str, tuple[str, str]]
ROW_COUNTS: CountSpecs = {
    "school_rows": ("schools", "true"),
    "student_rows": ("students", "true"),
    "demographics_rows": ("demographics", "true"),
    "score_rows": ("scores", "true"),
}


class MatchStrategy(Enum):
    """The join keys used to match a feed row to a stored student."""

    # Match on either id or school code. A night then replaces whole schools, and
    # a student's demographics come from the school's latest row.
    EITHER_KEY = ("cb_id", "school_code")
    # Match on id only, leaving a school's other students unchanged. Rows need an id to be loaded.
    STUDENT_ID = ("cb_id",)


def require_loaded_columns(rows: DataFrame) -> None:
    """Fail before anything is written if the feed lacks a column that the model stores."""
    present = {column.lower() for column in rows.columns}
    missing = [
        column for column in ("row_id", *LOADED_COLUMNS) if column not in present
    ]
    if missing:
        raise ValueError(f"the feed lacks the columns {', '.join(missing)}")


def quarantine_rows(rows: DataFrame, strategy: MatchStrategy) -> dict[str, DataFrame]:
    """Return the rows that cannot be loaded with `strategy`, keyed by quarantine table name."""
    if strategy is MatchStrategy.STUDENT_ID:
        return {"unkeyed_rows": rows.filter(is_blank("cb_id"))}
    return {}


def find_new_schools(schools: DataFrame, rows: DataFrame, night: Column) -> DataFrame:
    """Return the schools in `rows` that are not stored yet, with the first `night` each appears."""
    feed_schools = (
        rows.groupBy(trimmed("ai_name").alias("school_id"))
        .agg(F.min(night).alias("night"))
        .filter(col("school_id").isNotNull())
    )
    return exclude_keys(feed_schools, schools, "school_id").withColumn(
        "school_name", col("school_id")
    )


@dataclass(frozen=True)
class LoadPlan:
    """The student deletes and inserts of a load, and the tables derived from them.

    `departures` holds the stored students to delete and `arrivals` the students to insert.
    Both have a `replaced_on` night, which is null for an inserted student who remains current.
    `arrivals` carries their names, and `links` their join keys to demographics and scores.
    """

    before: Model
    rows: DataFrame
    keys: KeySpace
    departures: DataFrame
    arrivals: DataFrame
    links: DataFrame

    @property
    def after(self) -> Model:
        """The model after the load. Inserted rows record their source feed row in `row_id`."""
        return Model(self._table_after)

    def _table_after(self, name: str) -> DataFrame:
        existing = self.before.table(name)
        if name in STUDENT_TABLES:
            return upsert(existing, self.departures, self.added(name), "student_key")
        return (
            union_all([existing, self.added(name)]) if name == "schools" else existing
        )

    def added(self, name: str, *id_columns: str) -> DataFrame:
        """Return the rows inserted into a table that are still current after the last night.

        Demographics and scores can also include `id_columns`: `cb_id`, `school_code` or both.
        """
        rows = self._arriving(name, isnull("replaced_on"), *id_columns)
        return rows.drop("added_on", "replaced_on")

    def _arriving(self, name: str, condition: Column, *id_columns: str) -> DataFrame:
        """Build a table's inserts for students matching `condition`, with validity intervals."""
        if name == "schools":
            schools = find_new_schools(self.before.schools, self.rows, col("night"))
            return schools.withColumnRenamed("night", "added_on")
        students = (self.arrivals if name == "students" else self.links).filter(
            condition
        )
        students = self.keys.with_student_key(students).withColumn(
            "added_on", col("night")
        )
        base_columns = ["student_key", *id_columns, "added_on", "replaced_on"]
        if name == "students":
            lineage = ["row_id", "file_date", "staged_rows", "loaded_as"]
            return students.select(*base_columns, *names(STUDENT_FIELDS), *lineage)
        if name == "demographics":
            row_refs = students.select(
                *base_columns, col("demographics_row").alias("row_id")
            )
            joined = shuffle_join(
                row_refs, self.rows.drop(*id_columns), ["row_id"], "inner"
            )
            return joined.select(
                *base_columns, *to_stored_columns(*names(DEMOGRAPHIC_FIELDS)), "row_id"
            )
        # Convert after the join: it costs more than the shuffle, and most results in a backlog
        # belong to superseded students.
        columns = to_stored_columns(*names(SCORE_FIELDS))
        join_keys = ["night", "cb_id"]
        results = self.rows.filter(has_result())
        results = results.select(
            "night", "row_id", *to_stored_columns("cb_id"), *sources(SCORE_FIELDS)
        )
        student_slots = students.select(
            *dict.fromkeys([*join_keys, *base_columns]), "slot"
        )
        matched = shuffle_join(results, student_slots, join_keys, "inner")
        return self.keys.with_score_key(matched).select(
            "score_key", *base_columns, *columns, "row_id"
        )

    def write(
        self,
        snapshot: Snapshot,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> Snapshot:
        """Write a draft snapshot of the model after the load, along with any extra tables.

        Only inserted rows and the keys of deleted students are written. Once most stored
        students are soft-deleted, the tables are rewritten without them instead.
        """
        replace = dict(replace or {})
        append = {"schools": self.added("schools"), **(append or {})}
        has_deletions = DELETED_STUDENTS in snapshot.deletions.values()
        delete_keys = self.departures.select("student_key")
        deleted = (
            delete_keys.union(snapshot.table(DELETED_STUDENTS))
            if has_deletions
            else delete_keys
        )
        deleted, stored_count = run_concurrently(
            snapshot.spark, deleted.count, snapshot.stored_rows("students").count
        )
        if 2 * deleted > stored_count:
            return snapshot.write(replace | self.after.tables(STUDENT_TABLES), append)
        append |= {name: self.added(name) for name in STUDENT_TABLES}
        if not deleted:
            return snapshot.write(replace, append)
        (append if has_deletions else replace)[DELETED_STUDENTS] = delete_keys
        return snapshot.write(replace, append).deleting(
            DELETED_STUDENTS, STUDENT_TABLES
        )

    def _arrived(self, name: str, draft: Snapshot) -> DataFrame:
        """Read back the inserts saved by `write`; equivalent to `_arriving` for a single night."""
        rows = draft.last_appended(name)
        if name in STUDENT_TABLES:
            rows = rows.filter(col("student_key") > self.keys.last_student_key)
        return rows.withColumns(
            {"added_on": lit(1), "replaced_on": lit(None).cast("int")}
        )

    def lifetimes(self, specs: CountSpecs, draft: Snapshot | None = None) -> DataFrame:
        """Count the rows matching each of `specs`, grouped by `added_on` and `replaced_on`.

        `added_on` is null for existing rows and `replaced_on` for rows that remain current. All
        counts for a table are computed in a single pass.

        A load without a `night` column retains all its inserts. Pass its written `draft` to
        count them there instead of recomputing the joins.
        """
        existing_dfs, other_dfs = [], []
        for name in dict.fromkeys(name for name, _ in specs.values()):
            flags = [
                expr(sql).alias(label)
                for label, (table, sql) in specs.items()
                if table == name
            ]
            before = self.before.table(name)
            added = (
                self._arrived(name, draft) if draft else self._arriving(name, lit(True))
            )
            if name == "schools":
                other_dfs += [before.select(*flags), added.select(*flags, "added_on")]
            else:
                existing_dfs.append(before.select(*flags, "student_key"))
                other_dfs.append(added.select(*flags, "added_on", "replaced_on"))
        existing = shuffle_join(
            union_all(existing_dfs), self.departures, ["student_key"]
        )
        return (
            union_all([existing, *other_dfs])
            .groupBy("added_on", "replaced_on")
            .agg(*[count_if(label).alias(label) for label in specs])
            .unpivot(["added_on", "replaced_on"], list(specs), "counted", "rows")
            .filter(col("rows") > 0)
            .select("counted", "added_on", "replaced_on", "rows")
        )

    def with_counts(self, nights: DataFrame, specs: CountSpecs) -> DataFrame:
        """Given one row per `night`, add the model's row counts for `specs` after that night."""
        deltas = self.lifetimes(specs).selectExpr(
            "counted",
            "stack(2, coalesce(added_on, ''), rows, replaced_on, -rows) AS (night, change)",
        )
        net_changes = [
            F.sum(when(col("counted") == label, col("change"))).alias(label)
            for label in specs
        ]
        window = Window.orderBy("night")
        running_totals = {
            label: coalesce(F.sum(label).over(window), lit(0)) for label in specs
        }
        return (
            union_all(
                [
                    nights.withColumn("listed", lit(True)),
                    deltas.dropna().groupBy("night").agg(*net_changes),
                ]
            )
            .withColumns(running_totals)
            .filter("listed")
            .drop("listed")
        )


def plan_load(
    model: Model,
    rows: DataFrame,
    strategy: MatchStrategy,
    workspace: Workspace,
    *,
    night: str | None = None,
    later_rows: DataFrame | None = None,
    with_deleted: Model | None = None,
) -> LoadPlan:
    """Plan the load of cleaned feed `rows`, which must have a unique `row_id`.

    `night` names the column whose string value identifies and orders the nights; without it all
    rows form one night. Only the narrow delete and insert sets are materialised, and every
    table is derived from them, which keeps the tables consistent.

    To backfill late-arriving nights, pass as `later_rows` the rows of the other nights the model
    has loaded since the earliest of them. A night that is already in the model is then reloaded.

    `with_deleted` is the model including soft-deleted rows. If given, the maximum keys are read
    from it, which avoids a join.
    """
    require_loaded_columns(rows)
    if "file_date" not in rows.columns:
        rows = rows.withColumn("file_date", lit(None).cast("date"))
    rows = rows.withColumn("night", col(night).cast("string") if night else lit(1))
    if strategy is MatchStrategy.STUDENT_ID:
        rows = rows.filter(trimmed("cb_id").isNotNull())

    incoming = rows.select(
        "night",
        "row_id",
        "file_date",
        *to_stored_columns(*names(STUDENT_FIELDS), "assessment_date"),
    )
    if later_rows is None:
        deletes = _find_deletes(model.students, incoming, strategy)
    else:
        deletes = _find_deletes_excluding_newer(model.students, incoming, strategy)

    key_source = with_deleted or model
    key_tables = filter(
        key_source.has, (*STUDENT_TABLES, DELETED_STUDENTS, MERGED_STUDENTS)
    )
    keys, deletes, (inserts, links) = run_concurrently(
        workspace.spark,
        lambda: KeySpace.measure(rows, map(key_source.table, key_tables), workspace),
        lambda: workspace.save(deletes),
        lambda: _save_inserts(incoming, strategy, workspace, bool(night), later_rows),
    )
    return LoadPlan(model, rows, keys, deletes, inserts, links)


def _save_inserts(
    incoming: DataFrame,
    strategy: MatchStrategy,
    workspace: Workspace,
    several_nights: bool,
    later_rows: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Materialise `arrivals` and `links`, as one table unless splitting them avoids a shuffle."""
    loaded_as = col("night" if several_nights else "file_date").cast("string")
    students = _deduplicate_students(incoming, strategy).withColumn(
        "loaded_as", loaded_as
    )
    if strategy is MatchStrategy.STUDENT_ID:
        inserts = _build_inserts_by_student_id(students, several_nights)
    elif several_nights or later_rows is not None:
        inserts = _with_slot(
            _build_inserts_by_either_key(students, incoming, several_nights)
        )
    else:
        # A single night retains all its students, so the name columns can skip the lookup joins.
        inserts = workspace.save(
            students.withColumn("replaced_on", lit(None).cast("int"))
        )
        return inserts, _save_links(inserts, incoming, workspace)
    if later_rows is not None:
        inserts = _drop_superseded_inserts(inserts, later_rows, strategy)
    inserts = workspace.save(inserts)
    return inserts, inserts


def _save_links(
    inserts: DataFrame, incoming: DataFrame, workspace: Workspace
) -> DataFrame:
    """Materialise one night's `links`. Only duplicate ids are shuffled for slot assignment."""
    students = inserts.select("night", "row_id", *MatchStrategy.EITHER_KEY.value)
    links = workspace.save(
        _build_inserts_by_either_key(students, incoming, several_nights=False)
    )
    has_duplicate_id = coalesce("id_rows", lit(0)) > 1
    unique_links = links.filter(~has_duplicate_id).withColumn("slot", lit(0))
    return _with_slot(links.filter(has_duplicate_id)).unionByName(unique_links)


def _find_deletes(
    students: DataFrame, incoming: DataFrame, strategy: MatchStrategy
) -> DataFrame:
    matched = match_on_each_key(
        students, incoming, strategy.value, lambda _: {"first_night": F.min("night")}
    )
    replaced_on = over_any_key(least, strategy.value, "first_night")
    return matched.select("student_key", replaced_on.alias("replaced_on")).dropna()


def _find_deletes_excluding_newer(
    students: DataFrame, incoming: DataFrame, strategy: MatchStrategy
) -> DataFrame:
    """Find matched students not added by a later night, plus all students of reloaded nights."""
    keys = strategy.value
    matched = match_on_each_key(
        students, incoming, keys, lambda _: {"nights": collect_set("night")}
    )
    # Broadcast one row per night; a shuffle would skew all students into at most that many tasks.
    nights = incoming.selectExpr("night AS loaded_as", "night AS own_night").distinct()
    matched = lookup_join(matched, broadcast(nights), ["loaded_as"])
    since = coalesce("loaded_as", lit(""))
    first_nights = [
        array_min(F.filter(f"by_{key}.nights", lambda x: x >= since)) for key in keys
    ]
    replaced_on = least(*first_nights, "own_night")
    return matched.select("student_key", replaced_on.alias("replaced_on")).dropna()


def _drop_superseded_inserts(
    inserts: DataFrame, later_rows: DataFrame, strategy: MatchStrategy
) -> DataFrame:
    later_keys = later_rows.select("night", *to_stored_columns(*strategy.value))
    matched = match_on_each_key(
        inserts, later_keys, strategy.value, lambda _: {"last": F.max("night")}
    )
    last_seen_night = coalesce(over_any_key(greatest, strategy.value, "last"), "night")
    return matched.filter(last_seen_night <= col("night")).select(inserts.columns)


def _deduplicate_students(
    incoming: DataFrame, strategy: MatchStrategy, **aggregates: Column
) -> DataFrame:
    """Return the latest row for each student and night."""
    attributes = [name for name in names(STUDENT_FIELDS) if name not in strategy.value]
    return latest_per_key(
        incoming,
        ["night", *strategy.value],
        RECENCY_ORDER,
        keep=[*attributes, "file_date"],
        staged_rows=count("*"),
        **aggregates,
    )


def _next_night_for_key(key: str, several_nights: bool) -> Column:
    """Return the next night with the same `key` value, or null if there is none.

    Expects one row per key and night, so window partitions are bounded by the number of nights.
    """
    if not several_nights:
        return lit(None).cast("int")
    return lead("night").over(Window.partitionBy(key).orderBy("night"))


def _build_inserts_by_student_id(
    students: DataFrame, several_nights: bool
) -> DataFrame:
    return students.withColumns(
        {
            "demographics_row": col("row_id"),
            "slot": lit(0).cast("bigint"),
            "replaced_on": _next_night_for_key("cb_id", several_nights),
        }
    )


def _build_inserts_by_either_key(
    students: DataFrame, incoming: DataFrame, several_nights: bool
) -> DataFrame:
    keys = MatchStrategy.EITHER_KEY.value

    def build_aggregates(key: str) -> dict[str, Column]:
        return {
            "latest": F.max(struct(*RECENCY_ORDER)),
            "rows": count("*"),
            "next_night": _next_night_for_key(key, several_nights),
        }

    # A key with one row and no later night would only match the student's own row.
    def has_other_rows(match: Column) -> Column:
        return (match["rows"] > 1) | match["next_night"].isNotNull()

    matched = match_on_each_key(
        students, incoming, keys, build_aggregates, ["night"], having=has_other_rows
    )
    latest_row_id = over_any_key(greatest, keys, "latest")["row_id"]
    own_row_id = when(coalesce(*keys).isNotNull(), col("row_id"))
    return matched.select(
        *students.columns,
        coalesce(latest_row_id, own_row_id).alias("demographics_row"),
        when(isnotnull("cb_id"), coalesce("by_cb_id.rows", lit(1))).alias("id_rows"),
        over_any_key(least, keys, "next_night").alias("replaced_on"),
    )


def _with_slot(students: DataFrame) -> DataFrame:
    """Assign a distinct `slot` to each student sharing an id within a night.

    An id listed under several schools yields several students, each with all of its results.
    """
    # Students without an id get no results; the huge size bound only spreads them to avoid skew.
    max_group_size = coalesce("id_rows", lit(2**40))
    slot = slot_in_group(["night", "cb_id"], "row_id", max_group_size)
    return students.withColumn("slot", slot)
