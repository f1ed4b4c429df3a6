"""Complementary cell suppression for the performance cube, so no small group can be derived.

A suppressed cell can be recovered if its total and all sibling cells are published. Schools are
protected first, independently and in parallel. The all-school subtotals link the schools, so they
are published only where suppressed cells from different schools mask each other. As a result, no
linear combination of published cells reveals a small cell.

Suppressed cells are omitted from the release, just like empty ones. Listing one would reveal that
it contains at least one student, and such bounds are often enough to infer its exact size.
"""

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    getbit,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scoreloom.operators.joins import lookup_join
from scoreloom.privacy.disclosure import (
    FOLDS,
    decide_overall_release,
    decide_school_release,
)
from scoreloom.privacy.public_report import MIN_GROUP_SIZE
from scoreloom.reports.performance import CUBE_DIMENSIONS, compute_cube_aggregates
from scoreloom.reports.tallies import Scorecard
from scoreloom.sources.tables import Model, read_model, table_path, union_all
from scoreloom.sources.workspace import Workspace, resolve_output_folder, save_table

_SCORECARD = Scorecard(thresholds=(1200, 1400), decimals=2)
_WITHIN_SCHOOL_DIMENSIONS = CUBE_DIMENSIONS[1:]
_SCHOOL_BIT = 2 ** len(_WITHIN_SCHOOL_DIMENSIONS)


def build_suppressed_cube(
    model: Model, workspace: Workspace, min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return the performance cube cells that are safe to publish together."""
    cells = workspace.save(
        compute_cube_aggregates(model, _SCORECARD).withColumns(
            {"key": _cell_key(), "overall": col("summed_over") >= _SCHOOL_BIT}
        )
    )
    school_decisions = workspace.save(_decide_school_cell_release(cells, min_size))
    published_school_cells = school_decisions.where("shown AND NOT pooled")
    published_keys = union_all(
        [
            published_school_cells.select(
                "school_name", "key", lit(False).alias("overall")
            ),
            _decide_overall_cell_release(school_decisions, min_size).withColumn(
                "overall", lit(True)
            ),
        ]
    )
    published = lookup_join(
        cells, published_keys, published_keys.columns, "semi", nulls_match=True
    )
    return published.select("summed_over", *CUBE_DIMENSIONS, *_SCORECARD.figures())


def _cell_key() -> Column:
    mask = col("summed_over") % _SCHOOL_BIT
    last_index = len(_WITHIN_SCHOOL_DIMENSIONS) - 1
    dimension_hashes = [
        when(getbit(mask, lit(last_index - i)) == 0, xxhash64(dimension)).otherwise(0)
        for i, dimension in enumerate(_WITHIN_SCHOOL_DIMENSIONS)
    ]
    return array(mask, *dimension_hashes)


def _is_pooled(cells: DataFrame, min_size: int) -> Column:
    """Return whether a school is pooled with others and has none of its own cells published.

    If the small schools combined are still below `min_size`, they are pooled with the next smallest
    school. Otherwise the all-school cells would disclose that group and could not be published.
    """
    school_totals = cells.where(col("summed_over") == _SCHOOL_BIT - 1)
    smallest_schools = school_totals.orderBy("students", "school_name").take(min_size)
    small_counts = [
        school.students for school in smallest_schools if school.students < min_size
    ]
    pool = (
        smallest_schools[: len(small_counts) + 1]
        if 0 < sum(small_counts) < min_size
        else []
    )
    conditions = (col("school_name").eqNullSafe(school.school_name) for school in pool)
    return reduce(or_, conditions, lit(False))


def _decide_school_cell_release(cells: DataFrame, min_size: int) -> DataFrame:
    """Decide which cells to publish per school. Tasks receive counts, never student-level rows."""
    schema = (
        "pooled boolean, school_name string, "
        "key array<bigint>, size bigint, shown boolean, twin array<bigint>"
    )
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def decide_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                *school_key, leaves = row.as_py().values()
                leaf_counts = Counter()
                for leaf in leaves:
                    leaf_counts[tuple(leaf["key"])] += leaf["students"]
                rows = [
                    (*school_key, *cell)
                    for cell in decide_school_release(leaf_counts, min_size)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return (
        cells.where(col("summed_over") == 0)
        .withColumn("pooled", _is_pooled(cells, min_size))
        .groupBy("pooled", when(~col("pooled"), col("school_name")).alias("school"))
        .agg(collect_list(struct("key", "students")).alias("tallies"))
        .mapInArrow(decide_release, schema)
    )


def _decide_overall_cell_release(
    school_decisions: DataFrame, min_size: int
) -> DataFrame:
    """Decide which all-school cells to publish. Their table is only as big as a large school's."""

    def decide_release(table: pa.Table) -> pa.Table:
        cells = (
            (
                tuple(key),
                size,
                suppressed,
                [(edge["fold"], tuple(edge["twin"])) for edge in twins],
            )
            for key, size, suppressed, twins in zip(
                *table.to_pydict().values(), strict=True
            )
        )
        return pa.table(
            {
                "key": pa.array(
                    decide_overall_release(cells, min_size), pa.list_(pa.int64())
                )
            }
        )

    twin_edge = struct(pmod(xxhash64("school_name"), lit(FOLDS)).alias("fold"), "twin")
    return (
        school_decisions.groupBy("key")
        .agg(
            F.sum("size").alias("size"),
            F.sum(when(col("shown"), 0).otherwise(col("size"))).alias("hidden"),
            collect_set(when(isnotnull("twin"), twin_edge)).alias("twins"),
        )
        .groupBy()
        .applyInArrow(decide_release, "key array<bigint>")
    )


def cube_complementary_suppression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the performance cube, suppressing cells so differencing cannot reveal small groups."""
    path = table_path(
        resolve_output_folder(spark, "protected_cube", output), "protected_cube"
    )
    with Workspace(spark) as workspace:
        return save_table(
            build_suppressed_cube(read_model(spark, data_dir), workspace), path
        )
