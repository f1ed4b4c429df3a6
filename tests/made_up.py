"""Small test tables. All people, IDs and corrupted values are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scoreloom.schema import (
    ADDRESS_FIELDS,
    FEED_COLUMNS,
    FIELDS,
    MEASURES,
    RACE_FLAGS,
    RACE_LABELS,
    TABLE_SCHEMAS,
    FieldKind,
    names,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
HEADER = [column.upper() for column in FEED_COLUMNS]


def build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(c, _ARROW_TYPES[dtype]) for c, dtype in columns])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet. Omitted tables default to empty and omitted columns to null."""
    labels = [
        {"race_code": code, "race_label": label} for code, label in RACE_LABELS.items()
    ]
    tables.setdefault("race_codes", labels)
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def build_feed_csv(*rows: dict) -> str:
    """Return the rows as CSV text with the full feed header."""
    lines = [
        HEADER,
        *[[row.get(column, "") for column in FEED_COLUMNS] for row in rows],
    ]
    return "".join(",".join(cells) + "\n" for cells in lines)


_BLANKS = [None, "", "  "]
_SCHOOLS = [
    "Ash High",
    "ash high",
    'Elm, "Old" Hall',
    "Éze",
    "E\u0301ze",
    "\uffee",
    "\U0001f3eb",
]
_CODES = ["007", "7", "0", "12", "340", "x9"]
_FIRST_NAMES = [
    "Ana",
    "ana",
    "Anna",
    "Ann",
    "Nan",
    "Äna",
    "An\U0001f600",
    "A",
    "",
    "Bo ",
]
_LAST_NAMES = ["Lee", "LEE", "Le", "Lée", "Ele", "Loo"]
_TEST_DAYS = [
    "2019-03-09",
    "2019-12-31",
    "2020-10-03",
    "2021-05-08",
    "2021-05-09",
    "2023-01-01",
]
_EDGE_CASE_DATES = [
    *(
        "unknown",
        "2021-02-30",
        "2021-05",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
    ),
    *(
        " 2021-05-08",
        "2021-05-08T10:00",
        "2021-05-08\n",
        "--",
        "\t--\xa0",
        "2022-99-99",
        "2021-13",
    ),
    *(
        "5/8/2021",
        "05/08/21",
        "1/5/69",
        "1/5/68",
        "12-5-21",
        "12-05-2021",
        "2/29/2021",
        "2/29/00",
    ),
    *("1/ 5/2021", "1/ 15/2021", "2021-1- 5", "2021-5", "2021-0", "2021-5-8"),
    *("1-5/2021", "1/1/0000"),
    *(
        "\u20035/8/2021\x1f",
        "8.5.2021",
        "\u0662\u0660\u0662\u0661-05-08",
        "\t",
        "12/31/0099",
    ),
]
_EDGE_CASE_NUMBERS = [
    *(
        "1240.0",
        "1,240",
        "--",
        "NaN",
        "99999999999",
        "12abc",
        "1e3",
        "+5",
        "5.",
        ".5",
        "-29.9",
    ),
    *(
        "\t12",
        "\xa012",
        "\x0112",
        "0x10",
        "1e",
        "- 5",
        "0400",
        "01600",
        "12d",
        "Infinity",
        "\t",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        " 1200 ",
        "1200\n",
        "-0",
        "28.5",
    ),
]
_FLAGS = [
    "Y",
    "y",
    " yes ",
    "YES\t",
    "N",
    "no",
    "1",
    "0",
    "TRUE",
    " t ",
    "F",
    "maybe",
    "--",
]
_RACE_CODES = [
    "0",
    "2",
    "4",
    "9",
    "9",
    "9.7",
    "09",
    " 12",
    "x",
    "99",
    "-1",
    "+3",
    "9" * 25,
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables with many hot keys, ties, orphans, duplicates and boundary values."""
    generator = _EdgeCaseGenerator(seed)
    files, lines = generator.files()
    student_keys = range(-20, 220)
    return {
        "feed_raw": generator.feed(700, raw=True),
        "feed_staged": generator.feed(260, raw=False),
        "feed_files": files,
        "feed_lines": lines,
        "schools": [
            {"school_id": name, "school_name": name.lower()}
            for name in (*_SCHOOLS[:4], " padded ")
        ],
        "students": [generator.student(key) for key in student_keys],
        "demographics": [generator.demographics(key) for key in range(-10, 230)],
        "scores": generator.with_repeats(
            "score_key", [generator.score() for _ in range(800)]
        ),
    }


class _EdgeCaseGenerator(random.Random):
    def mostly(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.25
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def with_repeats(self, key_column: str, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows[:10], k=len(rows) // 10)
        keys = self.sample(range(-(2**21), 2**23), len(rows))
        return [{**row, key_column: key} for row, key in zip(rows, keys, strict=True)]

    def student_id(self) -> str | None:
        return self.mostly(
            [f"s{self.randrange(200)}"], ["hot", "hot", " s1 ", "S1", *_BLANKS]
        )

    def cell(self, column: str) -> str | None:
        field = next(
            (field for field in FIELDS.values() if field.source == column), None
        )
        choices = {
            "cb_id": [self.student_id()],
            "ai_code": [
                *_CODES,
                " 12 ",
                str(self.randrange(500, 560)),
                str(self.randrange(500, 560)),
            ],
            "ai_name": [*_SCHOOLS, " Ash High ", "Ash High\t"],
            "cohort_year": [self.mostly(["2022", "2023"], _EDGE_CASE_NUMBERS)],
            "name_first": _FIRST_NAMES,
            "name_last": _LAST_NAMES,
            "gender": ["M", "F", " f ", "Male", "FEMALE\n", "X", "--"],
            "latest_sat_grade": [
                "6",
                "07",
                "80",
                "10",
                "11",
                " 12",
                "NA",
                "0",
                "6.0",
                "²",
            ],
            "derived_aggregate_race_eth": _RACE_CODES,
            "secondary_id": [self.mostly(_BLANKS, [f"k{self.randrange(150)}", "K1"])],
            "email": [
                self.mostly(
                    _BLANKS, [f"k{self.randrange(150)}", f" M{self.randrange(90)}"]
                )
            ],
        }.get(column)
        if choices is None and field and field.scale:
            step = 10 if field.scale[1] > 100 else 1
            valid_scores = range(field.scale[0], field.scale[1] + 1, step)
            choices = [
                self.mostly([str(self.choice(valid_scores))], _EDGE_CASE_NUMBERS)
            ]
        elif choices is None:
            by_kind = {
                FieldKind.DATE: [self.mostly(_TEST_DAYS, _EDGE_CASE_DATES, 0.5)],
                FieldKind.FLAG: _FLAGS,
            }
            choices = by_kind.get(
                field and field.kind, ["a", " a ", "B", "--", 'x,"y"', "z" * 40]
            )
        return self.mostly(choices, _BLANKS, 0.15)

    def feed(self, num_rows: int, raw: bool) -> list[dict]:
        rows = [
            {column: self.cell(column) for column in FEED_COLUMNS}
            for _ in range(num_rows)
        ]
        rows = self.with_repeats("row_id", rows)
        for row in rows if raw else ():
            file_timestamp = datetime(2022, 1, 1, tzinfo=UTC) + timedelta(
                days=self.choice([0, 1, 30, 31, 400])
            )
            row["file_date"] = file_timestamp.date()
            row["received_at"] = file_timestamp + timedelta(
                minutes=self.choice([0, 59, 60, 1439, 1440, 9000])
            )
        return rows

    def student(self, key: int) -> dict:
        return {
            "student_key": key,
            "cb_id": self.student_id(),
            "school_code": self.choice(
                [*_CODES, "900", "901", "902", "903", " 12", "", None]
            ),
            "first_name": self.mostly(_FIRST_NAMES, [None], 0.05),
            "last_name": self.mostly(_LAST_NAMES, [None], 0.05),
            "birth_date": self.choice(
                ["1900-01-01", "2004-05-06", "2020-01-01", "unknown", None]
            ),
        }

    def demographics(self, key: int) -> dict:
        return {
            "student_key": key,
            "school_id": self.mostly(_SCHOOLS[:3], [*_SCHOOLS, "Unknown"]),
            "cohort_year": self.mostly([2021, 2022], [None, 0, 2024, 2**31 - 1], 0.15),
            "gender": self.mostly(["F", "M"], ["f", "X", None]),
            "graduation_date": self.choice(
                ["2021-05", "2020-09", "2021-13", "2021-05-01", None]
            ),
            "aggregate_race_ethnicity": self.choice(_RACE_CODES),
            **{
                flag: self.mostly([0], [1, 1, None, 2], 0.2)
                for flag in names(RACE_FLAGS)
            },
            **{
                column: self.choice(["a", "B", None])
                for column in ("phone", *names(ADDRESS_FIELDS))
            },
        }

    def score(self) -> dict:
        def generate_measure(low: int, high: int) -> int | None:
            valid_score = self.randrange(low, high + 1, 100 if high > 100 else 1)
            return self.mostly(
                [valid_score], [None, None, 0, -1, 9999, 2**31 - 1], 0.08
            )

        return {
            "student_key": self.mostly([self.randrange(-5, 240)], [3], 0.33),
            "assessment_date": self.mostly(
                _TEST_DAYS, [*_EDGE_CASE_DATES, None, None], 0.15
            ),
            "registration_number": self.choice(["a", None]),
            **{field.name: generate_measure(*field.scale) for field in MEASURES},
            "essay_writing_subscore": self.choice([4, None]),
        }

    def line(self, header: list[str], separator: str) -> str:
        def format_cell(cell: str | None) -> str:
            cell = (cell or "").replace("\n", "")
            needs_quotes = (
                separator in cell or cell.startswith('"') or self.random() < 0.05
            )
            return '"{}"'.format(cell.replace('"', '""')) if needs_quotes else cell

        cells = [format_cell(self.cell(name.lower())) for name in header]
        line = separator.join(cells)
        malformed_lines = [
            *(
                "",
                " ",
                separator,
                '""',
                line[: len(line) // 2],
                line + separator,
                line + line,
            ),
            *(f'"open{separator}x', '"a"b', f'a"b{separator}"c""d"', "\ufeffx", "a\rb"),
            separator.join(header),
        ]
        return self.mostly([line], malformed_lines, 0.3)

    def files(self) -> tuple[list[dict], list[dict]]:
        layouts = [
            (HEADER, 60),
            (HEADER[::-1], 40),
            ([*HEADER, "EXTRA", "extra", ""], 30),
            (
                [
                    name
                    for name in HEADER
                    if name not in ("DISTRICT_NAME", "SECONDARY_ID")
                ],
                30,
            ),
            ([name.lower() for name in HEADER], 20),
            (HEADER[:-1], 10),
            ([*HEADER, "GENDER"], 10),
            (["GENDER"], 30),
            (HEADER, 0),
            (None, 3),
        ]
        files, lines = [], []
        for file_id, (header, num_lines) in zip(
            self.sample(range(-3, 40), 10), layouts, strict=True
        ):
            separator = self.choice("\t,")
            files.append(
                {
                    "file_id": file_id,
                    "file_name": self.choice(["results [1999-01-01].csv", "a/b=c.txt"]),
                    "file_date": date(2024, 1, self.randrange(1, 6)),
                    "received_at": datetime(2024, 1, self.randrange(1, 9), tzinfo=UTC),
                    "cell_separator": separator,
                    "header_line": header and separator.join(header),
                }
            )
            lines += [
                {
                    "file_id": file_id,
                    "line_text": self.line(header or HEADER, separator),
                }
                for _ in range(num_lines)
            ]
        return files, self.with_repeats(
            "line_id", [*lines, {"file_id": 99, "line_text": "stray"}]
        )
