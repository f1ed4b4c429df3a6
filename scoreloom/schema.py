"""The layout of the feed, the stored tables and the mapping between the two."""

from dataclasses import dataclass
from enum import Enum

# The sender's columns, in file order. All of them are text.
FEED_COLUMNS = tuple("""
    ai_code ai_name cohort_year district_name name_last name_first name_mi gender
    race_eth_cuban race_eth_mexican race_eth_puertorican race_eth_hisp_lat race_eth_non_hisp_lat
    race_eth_indian_alaskan race_eth_asian race_eth_africanamerican race_eth_hawaiian_pi
    race_eth_white race_eth_other derived_aggregate_race_eth birth_date cb_id secondary_id
    address_line1 address_line2 address_city address_state address_zip address_county
    address_country address_province foreign_address phone email homeschool
    student_search_service grad_date saa latest_registration_num latest_make_up latest_sat_date
    latest_sat_grade latest_sat_revised latest_sat_total latest_sat_ebrw latest_sat_math_section
    latest_sat_reading latest_sat_writ_lang latest_sat_math_test latest_sat_sci_cross
    latest_sat_hist_socst_cross latest_sat_words_context latest_sat_comm_evidence
    latest_sat_expr_ideas latest_sat_eng_convent latest_sat_heart_algebra latest_sat_adv_math
    latest_sat_probslv_data latest_sat_essay_reading latest_sat_essay_analysis
    latest_sat_essay_writing
    """.split())

# The sender's aggregate race/ethnicity codes; a new model's race_codes table starts from these.
RACE_LABELS = {
    0: "No Response",
    1: "American Indian/Alaska Native",
    2: "Asian",
    3: "Black/African American",
    4: "Hispanic/Latino",
    8: "Native Hawaiian/Other Pacific Islander",
    9: "White",
    10: "Other",
    12: "Two or more races",
}

# Stands for a blank school name and for a race/ethnicity code without a label.
UNKNOWN = "Unknown"

# The cut scores that reports and alerts measure totals against.
THRESHOLDS = (1200, 1400, 1500)


class FieldKind(Enum):
    """How a feed cell becomes a stored value."""

    TEXT = "text"
    SCHOOL = "school"
    DATE = "date"
    FLAG = "flag"
    INTEGER = "integer"
    REAL = "real"

    @property
    def stored_type(self) -> str:
        """Dates stay text, because the load keeps the ones it cannot read."""
        return {
            FieldKind.FLAG: "int",
            FieldKind.INTEGER: "int",
            FieldKind.REAL: "double",
        }.get(self, "string")


@dataclass(frozen=True)
class Field:
    """A stored column, the feed column it comes from and, for a measure, its scale."""

    name: str
    source: str
    kind: FieldKind = FieldKind.TEXT
    scale: tuple[int, int] | None = None


TOTAL_SCALE = (400, 1600)
SECTION_SCALE = (200, 800)
TEST_SCALE = (10, 40)
SKILL_SCALE = (1, 15)
ESSAY_SCALE = (2, 8)

STUDENT_FIELDS = (
    Field("cb_id", "cb_id"),
    Field("school_code", "ai_code"),
    Field("last_name", "name_last"),
    Field("first_name", "name_first"),
    Field("middle_initial", "name_mi"),
    Field("birth_date", "birth_date", FieldKind.DATE),
)

RACE_FLAGS = (
    Field("cuban", "race_eth_cuban", FieldKind.FLAG),
    Field("mexican", "race_eth_mexican", FieldKind.FLAG),
    Field("puerto_rican", "race_eth_puertorican", FieldKind.FLAG),
    Field("hispanic_latino", "race_eth_hisp_lat", FieldKind.FLAG),
    Field("non_hispanic_latino", "race_eth_non_hisp_lat", FieldKind.FLAG),
    Field("american_indian_alaskan", "race_eth_indian_alaskan", FieldKind.FLAG),
    Field("asian", "race_eth_asian", FieldKind.FLAG),
    Field("african_american", "race_eth_africanamerican", FieldKind.FLAG),
    Field("hawaiian_pacific_islander", "race_eth_hawaiian_pi", FieldKind.FLAG),
    Field("white", "race_eth_white", FieldKind.FLAG),
    Field("other", "race_eth_other", FieldKind.FLAG),
)

ADDRESS_FIELDS = (
    Field("street_line1", "address_line1"),
    Field("street_line2", "address_line2"),
    Field("city", "address_city"),
    Field("state", "address_state"),
    Field("zip", "address_zip"),
    Field("county_fips", "address_county"),
    Field("country_code", "address_country"),
    Field("province", "address_province"),
)

DEMOGRAPHIC_FIELDS = (
    Field("gender", "gender"),
    Field("school_id", "ai_name", FieldKind.SCHOOL),
    Field("cohort_year", "cohort_year", FieldKind.INTEGER),
    Field("homeschooled", "homeschool", FieldKind.FLAG),
    Field("student_search_service", "student_search_service", FieldKind.FLAG),
    Field("saa", "saa", FieldKind.FLAG),
    Field("graduation_date", "grad_date", FieldKind.DATE),
    Field("phone", "phone"),
    Field("email", "email"),
    *RACE_FLAGS,
    Field("aggregate_race_ethnicity", "derived_aggregate_race_eth"),
    *ADDRESS_FIELDS,
    Field("is_foreign", "foreign_address", FieldKind.FLAG),
)

VERBAL_SKILLS = (
    Field(
        "words_context_subscore",
        "latest_sat_words_context",
        FieldKind.INTEGER,
        SKILL_SCALE,
    ),
    Field(
        "command_evidence_subscore",
        "latest_sat_comm_evidence",
        FieldKind.INTEGER,
        SKILL_SCALE,
    ),
    Field(
        "expression_ideas_subscore",
        "latest_sat_expr_ideas",
        FieldKind.INTEGER,
        SKILL_SCALE,
    ),
    Field(
        "english_conventions_subscore",
        "latest_sat_eng_convent",
        FieldKind.INTEGER,
        SKILL_SCALE,
    ),
)

MATH_SKILLS = (
    Field(
        "heart_algebra_subscore",
        "latest_sat_heart_algebra",
        FieldKind.INTEGER,
        SKILL_SCALE,
    ),
    Field(
        "advanced_math_subscore", "latest_sat_adv_math", FieldKind.INTEGER, SKILL_SCALE
    ),
    Field(
        "problem_solving_data_subscore",
        "latest_sat_probslv_data",
        FieldKind.INTEGER,
        SKILL_SCALE,
    ),
)

SKILLS = (*VERBAL_SKILLS, *MATH_SKILLS)

MEASURES = (
    Field("total_score", "latest_sat_total", FieldKind.INTEGER, TOTAL_SCALE),
    Field("ebrw_score", "latest_sat_ebrw", FieldKind.INTEGER, SECTION_SCALE),
    Field(
        "math_section_score",
        "latest_sat_math_section",
        FieldKind.INTEGER,
        SECTION_SCALE,
    ),
    Field("reading_test_score", "latest_sat_reading", FieldKind.INTEGER, TEST_SCALE),
    Field(
        "writing_language_score", "latest_sat_writ_lang", FieldKind.INTEGER, TEST_SCALE
    ),
    Field("math_test_score", "latest_sat_math_test", FieldKind.REAL, TEST_SCALE),
    Field("science_cross_score", "latest_sat_sci_cross", FieldKind.INTEGER, TEST_SCALE),
    Field(
        "history_socstudies_cross_score",
        "latest_sat_hist_socst_cross",
        FieldKind.INTEGER,
        TEST_SCALE,
    ),
    *SKILLS,
    Field(
        "essay_reading_subscore",
        "latest_sat_essay_reading",
        FieldKind.INTEGER,
        ESSAY_SCALE,
    ),
    Field(
        "essay_analysis_subscore",
        "latest_sat_essay_analysis",
        FieldKind.INTEGER,
        ESSAY_SCALE,
    ),
    Field(
        "essay_writing_subscore",
        "latest_sat_essay_writing",
        FieldKind.INTEGER,
        ESSAY_SCALE,
    ),
)

SCORE_FIELDS = (
    Field("registration_number", "latest_registration_num"),
    Field("assessment_date", "latest_sat_date", FieldKind.DATE),
    Field("is_makeup", "latest_make_up", FieldKind.FLAG),
    Field("grade_level", "latest_sat_grade"),
    Field("is_revised", "latest_sat_revised", FieldKind.FLAG),
    *MEASURES,
)

FIELDS = {
    field.name: field for field in (*STUDENT_FIELDS, *DEMOGRAPHIC_FIELDS, *SCORE_FIELDS)
}

# A feed row carries a result if any of these cells is filled.
RESULT_COLUMNS = ("latest_sat_date", "latest_registration_num", "latest_sat_total")

# The tables that a load changes.
MODEL_TABLES = ("schools", "students", "demographics", "scores")


def names(fields: tuple[Field, ...]) -> list[str]:
    return [field.name for field in fields]


def sources(fields: tuple[Field, ...]) -> list[str]:
    return [field.source for field in fields]


def _fields_to_ddl(fields: tuple[Field, ...]) -> str:
    return ", ".join(f"{field.name} {field.kind.stored_type}" for field in fields)


_FEED_COLUMNS_DDL = ", ".join(f"{column} string" for column in FEED_COLUMNS)

TABLE_SCHEMAS = {
    "feed_raw": f"row_id bigint, file_date date, received_at timestamp, {_FEED_COLUMNS_DDL}",
    "feed_staged": f"row_id bigint, {_FEED_COLUMNS_DDL}",
    "feed_files": (
        "file_id bigint, file_name string, file_date date, received_at timestamp, "
        "cell_separator string, header_line string"
    ),
    "feed_lines": "line_id bigint, file_id bigint, line_text string",
    "schools": "school_id string, school_name string",
    "students": f"student_key bigint, {_fields_to_ddl(STUDENT_FIELDS)}",
    "demographics": f"student_key bigint, {_fields_to_ddl(DEMOGRAPHIC_FIELDS)}",
    "scores": f"score_key bigint, student_key bigint, {_fields_to_ddl(SCORE_FIELDS)}",
    "race_codes": "race_code bigint, race_label string",
}
