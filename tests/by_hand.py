"""Naive reference implementations of file parsing and loading, one row and file date at a time."""

from collections import Counter
from dataclasses import dataclass
from pathlib import Path

from scoreloom.functions.sql import CLEANED_FEED, typed_feed_query
from scoreloom.schema import FEED_COLUMNS
from tests.compare import run_sql
from tests.made_up import read_rows, write_tables


def split_line(line: str, separator: str) -> list[str] | None:
    """Parse a line into cells character by character. Return None if the quoting is malformed."""
    cells, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state != "quoted" and character == separator:
            cells.append("")
            state = "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif state == "closed" and character != '"':
            return None
        else:
            cells[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else cells


@dataclass
class ArchivedFile:
    file_id: int
    separator: str
    header: list[str] | None
    # Maps line id to (text, cells); cells is None for rejected lines. Empty lines are omitted.
    lines: dict[int, tuple[str, list[str] | None]]

    @property
    def accepted(self) -> bool:
        header_columns = [name.lower() for name in self.header or []]
        required_columns = set(FEED_COLUMNS) - {"district_name", "secondary_id"}
        return all(header_columns.count(column) == 1 for column in required_columns)

    def feed_rows(self) -> list[dict]:
        return [
            {
                "row_id": line_id,
                **dict(zip(map(str.lower, self.header), cells, strict=False)),
            }
            for line_id, (_, cells) in self.lines.items()
            if cells and self.accepted
        ]


def read_archived_files(data_dir: str) -> list[ArchivedFile]:
    lines = sorted(read_rows(data_dir, "feed_lines"), key=lambda line: line["line_id"])
    files = []
    for row in sorted(
        read_rows(data_dir, "feed_files"), key=lambda f: (f["file_date"], f["file_id"])
    ):
        separator = row["cell_separator"]
        header = (
            None if row["header_line"] is None else row["header_line"].split(separator)
        )
        files.append(ArchivedFile(row["file_id"], separator, header, {}))
        for line in lines:
            if header and line["file_id"] == row["file_id"] and line["line_text"]:
                cells = split_line(line["line_text"], separator)
                is_valid = cells and len(cells) <= len(header)
                files[-1].lines[line["line_id"]] = (
                    line["line_text"],
                    cells if is_valid else None,
                )
    return files


def cleaned(folder: Path, rows: list[dict], *, convert: bool = False) -> list[dict]:
    sql = typed_feed_query(CLEANED_FEED) if convert else f"FROM {CLEANED_FEED}"
    return run_sql(write_tables(folder, feed_raw=rows), sql)


class RowCountModel:
    """A reference model that tracks only the per-student state needed to compute row counts."""

    def __init__(self, data_dir: str):
        self.schools = {row["school_id"] for row in read_rows(data_dir, "schools")}
        demographics_keys = [
            row["student_key"] for row in read_rows(data_dir, "demographics")
        ]
        score_keys, score_sums = [], Counter()
        for row in read_rows(data_dir, "scores"):
            score_keys.append(row["student_key"])
            score_sums[row["student_key"]] += row["total_score"] or 0
        self.students = [
            (
                s["cb_id"],
                s["school_code"],
                demographics_keys.count(key),
                score_keys.count(key),
                score_sums[key],
            )
            for s in read_rows(data_dir, "students")
            for key in [s["student_key"]]
        ]
        self.orphans = (
            len(demographics_keys) - sum(student[2] for student in self.students),
            len(score_keys) - sum(student[3] for student in self.students),
            score_sums.total() - sum(student[4] for student in self.students),
        )

    def load(self, rows: list[dict]) -> None:
        student_ids, school_codes, school_names = (
            {row[column] for row in rows} - {None}
            for column in ("cb_id", "school_code", "school_name")
        )
        self.schools |= school_names
        self.students = [
            s
            for s in self.students
            if s[0] not in student_ids and s[1] not in school_codes
        ]
        for cb_id, code in {(row["cb_id"], row["school_code"]) for row in rows}:
            results = [
                row
                for row in rows
                if cb_id and row["cb_id"] == cb_id and row["has_result"]
            ]
            score_sum = sum(row["total_score"] or 0 for row in results)
            self.students.append(
                (cb_id, code, bool(cb_id or code), len(results), score_sum)
            )

    def total_sum(self) -> int:
        return self.orphans[2] + sum(student[4] for student in self.students)

    def counts(self) -> dict[str, int]:
        return {
            "school_rows": len(self.schools),
            "student_rows": len(self.students),
            "demographics_rows": self.orphans[0]
            + sum(student[2] for student in self.students),
            "score_rows": self.orphans[1]
            + sum(student[3] for student in self.students),
        }
