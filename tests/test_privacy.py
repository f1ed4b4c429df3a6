"""Test that identifiers and suppressed values cannot be read or inferred from released data."""

import csv
import hashlib
import hmac
import random
from collections import defaultdict
from itertools import product
from operator import itemgetter
from pathlib import Path

import numpy as np
import pytest

from scoreloom.privacy.pseudonyms import pseudonymised_feed_export
from scoreloom.privacy.public_report import public_equity_report
from scoreloom.privacy.suppression import cube_complementary_suppression
from scoreloom.reports.performance import CUBE_DIMENSIONS
from scoreloom.reports.sql import PERFORMANCE_CUBE_SQL
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.made_up import read_rows, write_tables

# Dummy secret for tests only.
SECRET = "correct horse"


def read_csv_rows(paths) -> list[dict]:
    rows = []
    for path in paths:
        with path.open(encoding="utf-8", newline="") as file:
            rows += [row | {"folder": path.parent.name} for row in csv.DictReader(file)]
    return rows


def test_export_replaces_ids_with_hmac_and_preserves_remaining_columns(
    spark, data_dir, tmp_path
):
    result_df = pseudonymised_feed_export(spark, data_dir, tmp_path, secret=SECRET)
    assert not {"cb_id", "name_last", "email", "address_zip"} & set(result_df.columns)
    key = hashlib.sha256(SECRET.encode()).digest()
    expected = []
    for row in read_rows(data_dir, "feed_staged"):
        student_id = (row["cb_id"] or "").strip(" ")
        row["pseudonym"] = (
            hmac.new(key, student_id.encode(), "sha256").hexdigest()
            if student_id
            else None
        )
        expected.append({column: row[column] for column in result_df.columns})
    assert_same_rows(result_df, expected)

    expected_csv_rows = [
        {c: "" if v is None else str(v) for c, v in row.items()} | {"folder": "extract"}
        for row in expected
    ]
    assert_same_rows(read_csv_rows(tmp_path.rglob("part-*.csv")), expected_csv_rows)


def test_export_rejects_empty_secret(spark, odd_dir):
    with pytest.raises(ValueError, match="secret"):
        pseudonymised_feed_export(spark, odd_dir, secret="")


def test_public_report_partitions_by_cohort_and_suppresses_small_groups(
    spark, sample_dir, tmp_path
):
    report = collect_rows(public_equity_report(spark, sample_dir, tmp_path))
    csv_rows = read_csv_rows(tmp_path.rglob("part-*.csv"))
    group_key = itemgetter("school_name", "race_ethnicity")
    expected = [(f"cohort_year={row['cohort_year']}", group_key(row)) for row in report]
    assert sorted((row["folder"], group_key(row)) for row in csv_rows) == sorted(
        expected
    )
    for row in csv_rows:
        metrics = [
            row["students_in_group"],
            row["avg_total_score"],
            row["pct_1200_or_above"],
        ]
        assert (
            metrics == ["", "", ""]
            if row["suppressed"] == "true"
            else int(metrics[0]) >= 10
        )


def cell_key(cell: dict) -> tuple:
    return (cell["summed_over"], *(cell[dimension] for dimension in CUBE_DIMENSIONS))


def roll_up_key(key: tuple, mask: int) -> tuple:
    return (
        key[0] | mask,
        *(None if mask & 8 >> i else value for i, value in enumerate(key[1:])),
    )


def get_sizes_and_released_cells(
    spark, data_dir: str
) -> tuple[dict[tuple, int], set[tuple]]:
    """Return the true size of every non-empty cell and the keys of the released cells."""
    expected_cells = {
        cell_key(cell): cell for cell in run_sql(data_dir, PERFORMANCE_CUBE_SQL)
    }
    rows = collect_rows(cube_complementary_suppression(spark, data_dir))
    for cell in rows:
        assert cell == pytest.approx(expected_cells[cell_key(cell)], abs=0.0051)
        assert cell["students_assessed"] >= 10
    released = set(map(cell_key, rows))
    assert len(released) == len(rows)
    return {
        key: cell["students_assessed"] for key, cell in expected_cells.items()
    }, released


def group_cells_by_marginal(cells) -> dict[tuple, list[tuple]]:
    """Map each (marginal total, dimension bit) pair to the cells that sum to that total."""
    cells_by_marginal = defaultdict(list)
    for key in cells:
        for bit in (bit for bit in (8, 4, 2, 1) if not key[0] & bit):
            cells_by_marginal[roll_up_key(key, bit), bit].append(key)
    return cells_by_marginal


def assert_bounds_never_meet(sizes: dict[tuple, int], released: set[tuple]) -> None:
    """Assert that propagating bounds to a fixed point reveals no small cell's exact size.

    Simulates a differencing attack in which most of the empty cells are also known.
    """
    lower = {key: sizes[key] if key in released else 0 for key in sizes}
    upper = {key: sizes[key] if key in released else 10**9 for key in sizes}
    cells_by_marginal = group_cells_by_marginal(sizes)
    previous_bounds = None
    while previous_bounds != (previous_bounds := (dict(lower), dict(upper))):
        for (total, _), children in cells_by_marginal.items():
            lower_sum = sum(map(lower.get, children))
            upper_sum = sum(map(upper.get, children))
            lower[total], upper[total] = max(lower[total], lower_sum), min(
                upper[total], upper_sum
            )
            for child in children:
                siblings_lower = lower_sum - lower[child]
                siblings_upper = upper_sum - upper[child]
                lower[child] = max(lower[child], lower[total] - siblings_upper)
                upper[child] = min(upper[child], upper[total] - siblings_lower)
    assert all(lower[key] <= sizes[key] <= upper[key] for key in sizes)
    assert not [key for key in sizes if sizes[key] < 10 and lower[key] == upper[key]]


def assert_cube_is_protected(spark, data_dir: str) -> set[tuple]:
    sizes, released = get_sizes_and_released_cells(spark, data_dir)
    assert_bounds_never_meet(sizes, released)

    # No suppressed cell is a linear combination of the released cells.
    row_index = {key: i for i, key in enumerate(sizes)}
    leaf_cells = [key for key in sizes if key[0] == 0]
    matrix = np.zeros((len(sizes), len(leaf_cells)))
    for column, key in enumerate(leaf_cells):
        matrix[[row_index[roll_up_key(key, mask)] for mask in range(16)], column] = 1
    suppressed = np.array([key not in released for key in sizes])
    residuals = (
        matrix[suppressed]
        - matrix[suppressed]
        @ np.linalg.pinv(matrix[~suppressed], 1e-9)
        @ matrix[~suppressed]
    )
    assert np.abs(residuals).max(axis=1).min() > 1e-6

    # A released total minus its released children must be zero or at least the minimum group size.
    for (total, _), children in group_cells_by_marginal(sizes).items():
        remainder = sum(sizes[child] for child in children if child not in released)
        assert remainder == 0 or remainder >= 10 or total not in released
    return released


def test_suppressed_cells_cannot_be_inferred(spark, data_dir):
    assert (15, None, None, None, None) in assert_cube_is_protected(spark, data_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_most_large_cells_are_released_without_disclosing_small_cells(
    spark, sample_dir, scale
):
    sizes, released = get_sizes_and_released_cells(
        spark, str(Path(sample_dir).with_name(scale))
    )
    assert len(released) > sum(size >= 10 for size in sizes.values()) / 2
    assert_bounds_never_meet(sizes, released)


def write_model_tables(data_dir, demographics: list[dict]) -> str:
    keys = [{"student_key": key, "score_key": key} for key in range(len(demographics))]
    return write_tables(
        data_dir,
        schools=[{"school_id": school, "school_name": school} for school in "abc"],
        students=keys,
        demographics=[key | row for key, row in zip(keys, demographics, strict=True)],
        scores=[
            key | {"total_score": 400 + key["score_key"] * 37 % 1200} for key in keys
        ],
    )


@pytest.mark.parametrize("seed", range(3))
def test_all_school_totals_disclose_no_suppressed_cells_with_few_schools(
    spark, tmp_path, seed
):
    rng = random.Random(seed)
    demographics = [
        {
            "school_id": school,
            "cohort_year": cohort,
            "gender": gender,
            "aggregate_race_ethnicity": race,
        }
        for school in "abc"[: seed + 1]
        for cohort in (2021, 2022)
        for gender in "FM"
        for race in "249"
        for _ in range(rng.choice([0, 3, 8, 11, 12, 13, 14, 15, 16]))
    ]
    demographics.append(demographics[0] | {"aggregate_race_ethnicity": "1"})
    assert_cube_is_protected(spark, write_model_tables(tmp_path, demographics))


def test_suppression_handles_high_cardinality_cube(spark, tmp_path):
    rng = random.Random(4)
    columns = ("cohort_year", "gender", "aggregate_race_ethnicity")
    demographics = [
        {"school_id": school, **dict(zip(columns, combination, strict=True))}
        for combination in product(range(1900, 2020), "ABCDE", "12349")
        for school in "ab"
        for _ in range(rng.choice([2, *range(10, 19)]))
    ]
    sizes, released = get_sizes_and_released_cells(
        spark, write_model_tables(tmp_path, demographics)
    )
    assert sum(key[0] == 8 for key in sizes) == 3000 and len(released) > len(sizes) / 3
    assert_bounds_never_meet(sizes, released)


def test_empty_model_returns_empty_cube(spark, empty_dir):
    assert cube_complementary_suppression(spark, empty_dir).collect() == []
