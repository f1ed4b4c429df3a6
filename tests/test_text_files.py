"""Tests for reading, cleaning and loading landed text files. All file contents are synthetic."""

import gzip
import os
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from scoreloom.plans.cleanup import clean_landing, feed_file_cleanup
from scoreloom.plans.load import MatchStrategy
from scoreloom.plans.nightly import (
    feed_file_import,
    nightly_run_from_files,
    run_nightly,
)
from scoreloom.schema import FEED_COLUMNS
from scoreloom.sources import landing
from scoreloom.sources.delimited import count_cells, join_cells, split_cells
from scoreloom.sources.store import Snapshot
from scoreloom.sources.tables import create_model_store, read_model, create_local_table
from scoreloom.sources.workspace import Workspace
from tests.by_hand import RowCountModel, read_archived_files, cleaned, split_line
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import HEADER, build_feed_csv
from tests.settings import get_final_plan, session_settings

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "300"}
PASSTHROUGH_PARSER = landing.Parser(
    lambda header: header,
    lambda lines_df: lines_df.withColumn("looks_cleaned", lit(False)),
)


def text_of(directory: Path) -> list[str]:
    return [
        part.read_bytes().decode() for part in sorted(directory.rglob("part-*.txt"))
    ]


def test_split_cells_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars) for length in range(7) for chars in product('a,"', repeat=length)
    ]
    line_col, delimiter = col("line"), lit(",")
    cells_col = split_cells(line_col, delimiter)
    lines_df = create_local_table(spark, [(text,) for text in lines], "line string")
    for text, cells, cell_count, rejoined in lines_df.select(
        line_col,
        cells_col,
        count_cells(line_col, delimiter),
        join_cells(cells_col, delimiter),
    ).collect():
        assert cells == split_line(text, ",")
        assert cell_count == (cells and len(cells))
        assert cells is None or (rejoined and split_line(rejoined, ",") == cells)


def test_split_cells_handles_very_long_quoted_lines(spark):
    line = '"{}"\t'.format('x""' * 100_000) + "\t".join(["y"] * 50_000)
    cells_df = create_local_table(spark, [(line,)], "line string").select(
        split_cells(col("line"), lit("\t"))
    )
    assert cells_df.first()[0] == ['x"' * 100_000, *["y"] * 50_000]


def test_file_cleanup_returns_and_writes_cleaned_cells(spark, data_dir, tmp_path):
    result_df = feed_file_cleanup(spark, data_dir, tmp_path / "out")

    files = read_archived_files(data_dir)
    raw_cells = sorted(
        {
            (column, (cells[i] if i < len(cells) else ""))
            for file in files
            for _, cells in file.lines.values()
            for i, column in enumerate(file.header if cells else [])
            if column in HEADER
        }
    )
    raw_rows = [
        {"row_id": i, column.lower(): value}
        for i, (column, value) in enumerate(raw_cells)
    ]
    cleaned_values = {
        raw_cells[row["row_id"]]: row[raw_cells[row["row_id"]][0].lower()]
        for row in cleaned(tmp_path / "cells", raw_rows)
    }
    expected = {file.file_id: [] for file in files}
    for file in files:
        for line_id, (_, cells) in file.lines.items():
            padded = cells and zip(
                file.header, cells + [""] * len(file.header), strict=False
            )
            expected[file.file_id].append(
                {
                    "line_id": line_id,
                    "file_id": file.file_id,
                    "status": "cleaned" if cells else "rejected",
                    "cells": cells
                    and [cleaned_values.get(pair, pair[1]) for pair in padded],
                }
            )
    assert_same_rows(result_df, [row for rows in expected.values() for row in rows])

    delivery_dirs = sorted((tmp_path / "out/cleaned").glob("delivery=*"))
    for delivery_dir, file in zip(
        delivery_dirs, [file for file in files if file.lines], strict=True
    ):
        (text,) = text_of(delivery_dir)
        expected_cells = [
            row["cells"] for row in expected[file.file_id] if row["cells"]
        ]
        actual_cells = [
            split_line(line, file.separator) for line in text.split("\n")[:-1]
        ]
        assert actual_cells == [file.header, *expected_cells]
    rejected_lines = [
        text for file in files for text, cells in file.lines.values() if not cells
    ]
    quarantined = spark.read.parquet(str(tmp_path / "out/rejected_lines")).collect()
    assert sorted(row.text for row in quarantined) == sorted(rejected_lines)
    outcomes = (
        spark.read.parquet(str(tmp_path / "out/outcomes")).orderBy("delivery").collect()
    )
    assert [row.status for row in outcomes] == [
        "cleaned" if f.lines else "failed" for f in files
    ]


def test_file_import_stages_lines_from_accepted_files(spark, data_dir):
    expected = [
        {
            "line_id": row["row_id"],
            "file_id": file.file_id,
            **{c: row.get(c) for c in FEED_COLUMNS},
        }
        for file in read_archived_files(data_dir)
        for row in file.feed_rows()
    ]
    assert_same_rows(feed_file_import(spark, data_dir), expected)


def test_nightly_run_matches_sequential_file_loads(spark, data_dir, tmp_path):
    model, expected = RowCountModel(data_dir), []
    for file in read_archived_files(data_dir):
        rows = cleaned(tmp_path / str(file.file_id), file.feed_rows(), convert=True)
        model.load(rows)
        status = "loaded" if rows else "no_rows" if file.accepted else "bad_header"
        expected.append(
            {
                "file_id": file.file_id,
                "status": status,
                "rows_loaded": len(rows),
                **model.counts(),
            }
        )
    assert_same_rows(
        nightly_run_from_files(spark, data_dir, tmp_path / "out"), expected
    )
    published_tables = read_model(spark, tmp_path / "out/model").tables().values()
    assert [table.count() for table in published_tables] == list(
        model.counts().values()
    )


@pytest.mark.parametrize(
    "job", [feed_file_cleanup, feed_file_import, nightly_run_from_files]
)
def test_returns_no_rows_without_input_files(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_preserves_line_order_across_input_splits_and_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "LINES_PER_PART", 50)
    lines = [
        '"broken' if n % 50 == 0 else "" if n % 7 == 0 else f"{n},male"
        for n in range(1, 400)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/one [1].csv").write_text("\n".join(["ID,GENDER", *lines]))
    original_bytes = (tmp_path / "in/one [1].csv").read_bytes()

    with session_settings(spark, SMALL_SPLITS_CONF), Workspace(spark) as workspace:
        clean_landing(spark, tmp_path / "in", tmp_path / "out")
        (delivery,) = landing.list_deliveries(spark, tmp_path / "out/cleaned")
        parsed = landing.read_deliveries(
            workspace, tmp_path / "out/cleaned", [delivery], PASSTHROUGH_PARSER
        )
        actual_lines = [
            (row.line_number, ",".join(row.cells)) for row in parsed.lines.collect()
        ]
        expected_lines = [line.replace("male", "M") for line in lines if "male" in line]
        assert sorted(actual_lines) == list(enumerate(expected_lines, 1))

    assert delivery.name == "one [1].csv"
    assert [text.split("\n")[0] for text in text_of(tmp_path / "out/cleaned")] == [
        "ID,GENDER"
    ] * 8
    rejected_rows = spark.read.parquet(str(tmp_path / "out/rejected_lines")).collect()
    assert sorted(row.line_number for row in rejected_rows) == list(range(50, 400, 50))
    assert (tmp_path / "in/one [1].csv").read_bytes() == original_bytes


def test_handles_bom_crlf_gzip_and_invalid_encoding(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.txt").write_bytes(
        b'\xef\xbb\xbf"GENDER"\tNOTE\r\nf\tx\r\nm\t\xff\r\n'
    )
    (tmp_path / "in/b.csv.gz").write_bytes(gzip.compress(b"GRAD_DATE,NOTE\n6/1/23\n"))
    clean_landing(spark, tmp_path / "in", tmp_path / "out")
    assert text_of(tmp_path / "out/cleaned") == [
        '"GENDER"\tNOTE\nF\tx\n',
        "GRAD_DATE,NOTE\n2023-06,\n",
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out/rejected_lines"))
    assert rejected_df.select("line_number", "reason").collect() == [
        (2, "bad_encoding")
    ]


def test_reads_multi_megabyte_header_without_truncation(spark, tmp_path):
    header = "N" * 2**21 + ",GENDER\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/wide.csv").write_text(header + "x,female\n")
    assert clean_landing(spark, tmp_path / "in", tmp_path / "out").first()[2:] == (
        "cleaned",
        1,
        0,
    )
    assert text_of(tmp_path / "out/cleaned") == [header + "x,F\n"]


def test_reads_only_requested_files_in_single_scan(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "in box %+"
    landing_dir.mkdir()
    for i in range(60):
        (landing_dir / f"{i} é+%20.csv").write_text(f"N\n{i}\n")
    deliveries = landing.list_deliveries(spark, landing_dir)
    plans = []
    (landing_dir / "unwanted.csv.gz").write_text("opening this would fail")

    def capture_plan_and_save(workspace: Workspace, df, original_save=Workspace.save):
        plans.append(get_final_plan(df))
        return original_save(workspace, df)

    monkeypatch.setattr(Workspace, "save", capture_plan_and_save)
    with Workspace(spark) as workspace:
        lines = landing.read_deliveries(
            workspace, landing_dir, deliveries, PASSTHROUGH_PARSER
        ).lines.collect()
    assert sorted(f"{row.cells[0]} é+%20.csv" for row in lines) == [
        delivery.name for delivery in deliveries
    ]
    assert "".join(plans).count("FileScan text") == 1


def test_rejects_entire_directory_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "in/parts.csv").mkdir(parents=True)
    (tmp_path / "in/parts.csv/1").write_text("A,B\n1,2\n")
    (tmp_path / "in/parts.csv/2").write_text("B,A\n2,1\n")
    assert clean_landing(spark, tmp_path / "in", tmp_path / "out").first()[2:] == (
        "failed",
        0,
        2,
    )
    rejected_rows = spark.read.parquet(str(tmp_path / "out/rejected_lines")).collect()
    assert sorted(row[2:] for row in rejected_rows) == [
        (1, "bad_header", "1,2"),
        (2, "bad_header", "2,1"),
    ]


def test_loads_each_delivery_once_even_when_file_name_is_reused(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    model_dir = tmp_path / "model"
    landing_dir.mkdir()
    create_model_store(spark, model_dir)

    def run_load() -> list[tuple]:
        outcomes_df = run_nightly(
            spark, landing_dir, model_dir, MatchStrategy.STUDENT_ID
        )
        return [
            (row.status, row.rows_loaded, row.student_rows)
            for row in outcomes_df.collect()
        ]

    (landing_dir / "results.csv").write_text(
        build_feed_csv({"cb_id": "a", "gender": "male"}, {"ai_code": "1"})
    )
    assert run_load() == [("loaded", 2, 1)]
    assert run_load() == []
    (landing_dir / "results.csv").write_text(
        build_feed_csv({"cb_id": "b", "gender": "male"}, {"ai_code": "2"})
    )
    os.utime(landing_dir / "results.csv", (2e9, 2e9))
    assert run_load() == [("loaded", 2, 2)]

    snapshot = Snapshot.open(spark, model_dir)
    assert [row["gender"] for row in collect_rows(snapshot.table("demographics"))] == [
        "M",
        "M",
    ]
    assert (
        snapshot.table("delivery_log").count(),
        snapshot.table("unkeyed_rows").count(),
    ) == (2, 2)
