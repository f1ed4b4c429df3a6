"""Tests for loads and reports against hand-computed results. All student data is synthetic."""

import pytest

from scoreloom.jobs import JOBS
from tests.compare import collect_rows
from tests.made_up import write_tables

# (feed column, raw value, profile column, expected value)
VALUES = [
    ("ai_code", " 042 ", "student_code", "042"),
    ("ai_name", "Ash High ", "school_name", "Ash High"),
    ("cohort_year", "2023.0", "cohort_year", 2023),
    ("name_last", "Lee", "last_name", "Lee"),
    ("name_first", "Ana", "first_name", "Ana"),
    ("name_mi", "Q", "middle_initial", "Q"),
    ("gender", "F", "gender", "F"),
    ("derived_aggregate_race_eth", "12", "aggregate_race_ethnicity", "12"),
    ("birth_date", "2005-06-07T08:09", "birth_date", "2005-06-07"),
    ("cb_id", "id-1", "cb_id", "id-1"),
    ("address_line1", "1 Elm St", "street_line1", "1 Elm St"),
    ("address_line2", "Flat 2", "street_line2", "Flat 2"),
    ("address_city", "Oakton", "city", "Oakton"),
    ("address_state", "ZZ", "state", "ZZ"),
    ("address_zip", "00001", "zip", "00001"),
    ("address_county", "00002", "county_fips", "00002"),
    ("address_country", "XX", "country_code", "XX"),
    ("address_province", "North", "province", "North"),
    ("phone", "555-0100", "phone", "555-0100"),
    ("email", "ana@example.org", "email", "ana@example.org"),
    ("grad_date", "2023-06", "graduation_date", "2023-06"),
    ("latest_registration_num", "R7", "registration_number", "R7"),
    ("latest_sat_date", "2022-03-12", "assessment_date", "2022-03-12"),
    ("latest_sat_grade", "11", "grade_level", "11"),
    ("latest_sat_total", "1230", "total_score", 1230),
    ("latest_sat_ebrw", "610", "ebrw_score", 610),
    ("latest_sat_math_section", "620abc", "math_section_score", 620),
    ("latest_sat_reading", "30.9", "reading_test_score", 30),
    ("latest_sat_writ_lang", "31", "writing_language_score", 31),
    ("latest_sat_math_test", "32.5", "math_test_score", 32.5),
    ("latest_sat_sci_cross", "33", "science_cross_score", 33),
    ("latest_sat_hist_socst_cross", "34", "history_socstudies_cross_score", 34),
    ("latest_sat_words_context", "9", "words_context_subscore", 9),
    ("latest_sat_comm_evidence", "10", "command_evidence_subscore", 10),
    ("latest_sat_expr_ideas", "11", "expression_ideas_subscore", 11),
    ("latest_sat_eng_convent", "12", "english_conventions_subscore", 12),
    ("latest_sat_heart_algebra", "13", "heart_algebra_subscore", 13),
    ("latest_sat_adv_math", "14", "advanced_math_subscore", 14),
    ("latest_sat_probslv_data", "15", "problem_solving_data_subscore", 15),
    ("latest_sat_essay_reading", "4", "essay_reading_subscore", 4),
    ("latest_sat_essay_analysis", "5", "essay_analysis_subscore", 5),
    ("latest_sat_essay_writing", "--", "essay_writing_subscore", 0),
]
# Binary flags can hide swapped column mappings in a single row, so each is set in a separate row.
FLAGS = {
    "race_eth_cuban": "cuban",
    "race_eth_mexican": "mexican",
    "race_eth_puertorican": "puerto_rican",
    "race_eth_hisp_lat": "hispanic_latino",
    "race_eth_non_hisp_lat": "non_hispanic_latino",
    "race_eth_indian_alaskan": "american_indian_alaskan",
    "race_eth_asian": "asian",
    "race_eth_africanamerican": "african_american",
    "race_eth_hawaiian_pi": "hawaiian_pacific_islander",
    "race_eth_white": "white",
    "race_eth_other": "other",
    "foreign_address": "is_foreign",
    "homeschool": "homeschooled",
    "student_search_service": "student_search_service",
    "saa": "saa",
    "latest_make_up": "is_makeup",
    "latest_sat_revised": "is_revised",
}


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def collect_columns(df, columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(columns.split()).collect()), key=repr)


def test_feed_columns_map_to_expected_profile_columns(spark, tmp_path):
    feed_row = {feed_col: raw for feed_col, raw, _, _ in VALUES} | dict.fromkeys(
        FLAGS, "no"
    )
    feed_row |= {
        "row_id": 0,
        "district_name": "not loaded",
        "secondary_id": "not loaded either",
    }
    flag_rows = [
        {"row_id": row_id, "cb_id": flag, "latest_sat_total": "400", flag: " Yes"}
        for row_id, flag in enumerate(FLAGS, 1)
    ]
    data_dir = write_tables(tmp_path / "data", feed_staged=[feed_row, *flag_rows])
    JOBS["nightly_import"](spark, data_dir, tmp_path / "model")
    profiles = JOBS["student_profile"](spark, tmp_path / "model").drop("student_key")
    profiles = {row["cb_id"]: row for row in collect_rows(profiles)}

    expected = {profile_col: value for _, _, profile_col, value in VALUES}
    assert profiles["id-1"] == expected | dict.fromkeys(FLAGS.values(), 0)
    for flag, profile_col in FLAGS.items():
        non_null = {
            name: value for name, value in profiles[flag].items() if value is not None
        }
        assert non_null == {"cb_id": flag, "total_score": 400, profile_col: 1}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("small"),
        schools=table("school_id school_name", ("Ash", "Ash")),
        students=table(
            "student_key cb_id school_code",
            *((1, "a", "1"), (2, "b", "1"), (3, "c", "2"), (4, "d", "3")),
            *((5, "e", "3"), (6, "f", "3"), (7, "g", None)),
        ),
        demographics=table(
            "student_key school_id cohort_year gender aggregate_race_ethnicity",
            *((1, "Ash", 2022, "F", "2"), (2, "Ash", 2022, "M", "02")),
            *((3, "Ash", 2022, "F", "9.7"), (4, "Ash", None, "F", "5")),
            *((5, "Ash", 2022, "M", "2"), (99, "Ash", 2022, "M", "2")),
        ),
        scores=table(
            "score_key student_key assessment_date total_score ebrw_score math_test_score",
            # When assessment dates tie, the highest score_key counts as the latest.
            *(
                (11, 1, "2021-05-08", 1000, 500, 20.0),
                (12, 1, "2021-05-08", 1500, 750, 37.5),
            ),
            # Dates are compared as strings, so 'unknown' sorts after every date.
            *(
                (13, 2, "unknown", 1200, 601, 30.0),
                (14, 2, "2021-12-04", 900, 450, 20.0),
            ),
            *((15, 3, "2020-03-14", 1001, None, None), (16, 3, None, 1600, 800, 40.0)),
            (17, 4, "2021-05-08", 1400, 700, 35.0),
            # The latest score has a null total, so this student is excluded from the aggregates.
            *(
                (18, 5, "2020-03-14", 1300, 650, 30.0),
                (19, 5, "2021-05-08", None, 600, 30.0),
            ),
            *((20, 7, None, 800, 400, 20.5), (21, 99, "2021-05-08", 1600, 800, 40.0)),
        ),
        feed_staged=table(
            "row_id cb_id ai_code gender latest_sat_date latest_sat_total",
            (1, "a", "1", "F", "2022-03-12", "1310"),
            (2, "n", "1", "M", "2022-10-01", "1020"),
            (3, " c", "8", "F", None, None),
            (4, "a", "8", "X", "2021-01-01", "990"),
            (5, None, None, "M", "2022-03-12", "700"),
        ),
    )


def test_table_loads_return_expected_rows(spark, small_dir):
    students_df = JOBS["students_load"](spark, small_dir)
    assert collect_columns(students_df, "kept_key cb_id school_code") == [
        *((4, "d", "3"), (5, "e", "3"), (6, "f", "3"), (7, "g", None)),
        *(
            (None, "a", "1"),
            (None, "a", "8"),
            (None, "c", "8"),
            (None, "n", "1"),
            (None,) * 3,
        ),
    ]
    demographics_df = JOBS["demographics_load"](spark, small_dir)
    assert collect_columns(demographics_df, "kept_key cb_id school_code gender") == [
        *((4, None, None, "F"), (5, None, None, "M"), (99, None, None, "M")),
        *((None, "a", "1", "M"), (None, "a", "8", "F")),
        *((None, "c", "8", "X"), (None, "n", "1", "M")),
    ]
    assert collect_columns(
        JOBS["scores_load"](spark, small_dir), "kept_key cb_id total_score"
    ) == [
        *(
            (17, None, 1400),
            (18, None, 1300),
            (19, None, None),
            (20, None, 800),
            (21, None, 1600),
        ),
        *((None, "a", 1310),) * 2,
        *((None, "a", 990),) * 2,
        (None, "n", 1020),
    ]


def test_student_level_reports_return_expected_rows(spark, small_dir):
    assert collect_columns(
        JOBS["student_latest_score"](spark, small_dir), "cb_id score_key"
    ) == [*(("a", 12), ("b", 13), ("c", 15), ("d", 17), ("e", 19), ("g", 20))]
    assert collect_columns(
        JOBS["student_profile"](spark, small_dir), "cb_id school_name total_score"
    ) == [
        *(
            ("a", "Ash", 1500),
            ("b", "Ash", 1200),
            ("c", "Ash", 1001),
            ("d", "Ash", 1400),
        ),
        *(("e", "Ash", None), ("f", None, None), ("g", None, 800)),
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    {
        "school_performance": [
            (None, None, 1, 800, 400, None, None, None, 20.5, 0, 0, 0),
            ("Ash", None, 1, 1400, 700, None, None, None, 35, 100, 100, 0),
            (
                "Ash",
                2022,
                3,
                1233.67,
                675.5,
                None,
                None,
                None,
                33.75,
                66.67,
                33.33,
                33.33,
            ),
        ],
        "race_performance": [
            ("Asian", 2022, 2, 1350, 675.5, None, 100, 50),
            ("No Response", None, 1, 800, 400, None, 0, 0),
            ("Unknown", None, 1, 1400, 700, None, 100, 100),
            ("White", 2022, 1, 1001, None, None, 0, 0),
        ],
        "gender_performance": [
            (None, None, 1, 800, 400, None, 0, 0),
            ("F", None, 1, 1400, 700, None, 100, 100),
            ("F", 2022, 2, 1250.5, 750, None, 50, 50),
            ("M", 2022, 1, 1200, 601, None, 100, 0),
        ],
        "school_equity_gap": [
            (None, None, "No Response", 800, None, None, 1),
            ("Ash", None, "Unknown", 1400, None, None, 1),
            ("Ash", 2022, "Asian", 1350, 3701 / 3, 116.33, 2),
            ("Ash", 2022, "White", 1001, 3701 / 3, -232.67, 1),
        ],
    }.items(),
)
def test_aggregate_reports_return_expected_rows(spark, small_dir, job, expected):
    assert list(map(tuple, JOBS[job](spark, small_dir).collect())) == expected
