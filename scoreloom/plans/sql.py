"""DuckDB reference queries that define the expected output of the load jobs in tests."""

from scoreloom.functions.sql import (
    CLEANED_FEED,
    NUMBER,
    comma_join,
    parse_iso_date,
    trimmed,
    typed_feed_query,
)
from scoreloom.schema import (
    DEMOGRAPHIC_FIELDS,
    MEASURES,
    MODEL_TABLES,
    SCORE_FIELDS,
    FieldKind,
    names,
)

_DEMOGRAPHICS = names(DEMOGRAPHIC_FIELDS)
_SCORES = names(SCORE_FIELDS)

# CTEs for each table's retained and inserted rows when feed_staged is matched on either key.
LOAD_STEPS = f"""
staged AS ({typed_feed_query("feed_staged")}),
removed AS (
    SELECT student_key FROM students
    WHERE cb_id IN (SELECT cb_id FROM staged) OR school_code IN (SELECT school_code FROM staged)),
kept_schools AS (FROM schools),
kept_students AS (FROM students ANTI JOIN removed USING (student_key)),
kept_demographics AS (FROM demographics ANTI JOIN removed USING (student_key)),
kept_scores AS (FROM scores ANTI JOIN removed USING (student_key)),
added_schools AS (
    SELECT DISTINCT school_name AS school_id, school_name FROM staged
    WHERE school_name IS NOT NULL AND staged.school_name NOT IN (SELECT school_id FROM schools)),
added_students AS (
    SELECT row_id AS new_key, cb_id, school_code, last_name, first_name, middle_initial, birth_date,
        count(*) OVER (PARTITION BY cb_id, school_code) AS staged_rows
    FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY cb_id, school_code ORDER BY assessment_date DESC NULLS LAST, row_id DESC) = 1),
added_demographics AS (
    SELECT DISTINCT ON (new_key) new_key, pupil.cb_id, pupil.school_code, row_id,
        {comma_join(_DEMOGRAPHICS)}
    FROM added_students pupil
    JOIN staged ON pupil.cb_id = staged.cb_id OR pupil.school_code = staged.school_code
    ORDER BY assessment_date DESC NULLS LAST, row_id DESC),
added_scores AS (
    SELECT new_key, row_id, cb_id, pupil.school_code, {comma_join(_SCORES)}
    FROM added_students pupil JOIN staged USING (cb_id) WHERE has_result)
"""

FEED_CLEANUP_SQL = f"FROM {CLEANED_FEED}"

SCHOOLS_LOAD_SQL = f"""
WITH {LOAD_STEPS}
SELECT *, false AS is_new FROM kept_schools UNION ALL SELECT *, true FROM added_schools
"""

STUDENTS_LOAD_SQL = f"""
WITH {LOAD_STEPS}
SELECT * RENAME (student_key AS kept_key), 0 AS staged_rows FROM kept_students
UNION ALL BY NAME SELECT * EXCLUDE (new_key) FROM added_students
"""

DEMOGRAPHICS_LOAD_SQL = f"""
WITH {LOAD_STEPS}
SELECT NULL::BIGINT AS kept_key, * EXCLUDE (new_key) FROM added_demographics
UNION ALL BY NAME SELECT * RENAME (student_key AS kept_key) FROM kept_demographics
"""

SCORES_LOAD_SQL = f"""
WITH {LOAD_STEPS}
SELECT NULL::BIGINT AS kept_key, * EXCLUDE (new_key) FROM added_scores
UNION ALL BY NAME SELECT * EXCLUDE (student_key) RENAME (score_key AS kept_key) FROM kept_scores
"""

NIGHTLY_IMPORT_SQL = f"WITH {LOAD_STEPS}" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, rows_before, rows_before - kept AS rows_removed, rows_added,
        kept + rows_added AS rows_after
    FROM (SELECT (SELECT count(*) FROM {table}) AS rows_before,
        (SELECT count(*) FROM kept_{table}) AS kept,
        (SELECT count(*) FROM added_{table}) AS rows_added)"""
    for table in MODEL_TABLES
)

MODEL_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in MODEL_TABLES
)

_SCORES_IN_BRIEF = """count(*) AS score_count, max(assessment_date) AS latest_date,
    first(total_score ORDER BY assessment_date DESC NULLS LAST, {} DESC) AS latest_total"""

_STORED_ROSTER = f"""(
    SELECT student_key AS kept_key, cb_id, school_code, school_id, cohort_year, gender,
        coalesce(score_count, 0) AS score_count, latest_date, latest_total
    FROM students
    LEFT JOIN demographics USING (student_key)
    LEFT JOIN (SELECT student_key, {_SCORES_IN_BRIEF.format("score_key")} FROM scores GROUP BY ALL)
        USING (student_key))"""


def roster_after_load_by_id(*keep: str) -> str:
    """Build the roster query after upserting typed `staged` rows by ID, with the `keep` columns."""
    return f"""
    SELECT NULL::BIGINT AS kept_key, {comma_join(["cb_id", *keep])}, school_code, school_id,
        cohort_year, gender, coalesce(score_count, 0) AS score_count, latest_total
    FROM (
        SELECT DISTINCT ON (cb_id) * FROM staged WHERE cb_id IS NOT NULL
        ORDER BY assessment_date DESC NULLS LAST, row_id DESC)
    LEFT JOIN (
        SELECT cb_id, {_SCORES_IN_BRIEF.format("row_id")} FROM staged WHERE has_result GROUP BY ALL
    ) USING (cb_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (latest_date) FROM {_STORED_ROSTER} ANTI JOIN staged USING (cb_id)"""


IMPORT_BY_STUDENT_ID_SQL = (
    f"WITH staged AS ({typed_feed_query('feed_staged')}) {roster_after_load_by_id()}"
)

NIGHTLY_IMPORT_RESUME_SQL = f"""
WITH staged AS ({typed_feed_query(CLEANED_FEED, "file_date")}),
survivors AS (
    SELECT DISTINCT file_date, cb_id, school_code FROM staged pupil
    WHERE NOT EXISTS (
        FROM staged later WHERE later.file_date > pupil.file_date
        AND (later.cb_id = pupil.cb_id OR later.school_code = pupil.school_code))),
described AS (
    SELECT DISTINCT ON (pupil.file_date, pupil.cb_id, pupil.school_code)
        pupil.*, school_id, cohort_year, gender
    FROM survivors pupil
    LEFT JOIN staged ON staged.file_date = pupil.file_date
        AND (staged.cb_id = pupil.cb_id OR staged.school_code = pupil.school_code)
    ORDER BY assessment_date DESC NULLS LAST, row_id DESC)
SELECT NULL::BIGINT AS kept_key, cb_id, school_code, file_date, school_id, cohort_year, gender,
    coalesce(score_count, 0) AS score_count, latest_date, latest_total
FROM described
LEFT JOIN (
    SELECT file_date, cb_id, {_SCORES_IN_BRIEF.format("row_id")}
    FROM staged WHERE has_result GROUP BY ALL) USING (file_date, cb_id)
UNION ALL BY NAME
FROM {_STORED_ROSTER} pupil WHERE NOT EXISTS (
    FROM staged WHERE staged.cb_id = pupil.cb_id OR staged.school_code = pupil.school_code)
"""

SCORES_APPEND_NEW_SQL = f"""
WITH offers AS (
    SELECT DISTINCT ON (student_key, assessment_date, registration_number, total_score)
        row_id, student_key, {comma_join(_SCORES)}
    FROM ({typed_feed_query("feed_staged")}) JOIN students USING (cb_id) WHERE has_result
    ORDER BY row_id DESC)
SELECT NULL::BIGINT AS kept_key, * FROM offers WHERE NOT EXISTS (
    FROM scores WHERE scores.student_key = offers.student_key
        AND scores.assessment_date IS NOT DISTINCT FROM offers.assessment_date
        AND scores.registration_number IS NOT DISTINCT FROM offers.registration_number
        AND scores.total_score IS NOT DISTINCT FROM offers.total_score)
UNION ALL BY NAME SELECT * RENAME (score_key AS kept_key) FROM scores
"""


def _strict_cast(text: str, kind: FieldKind) -> str:
    value = f"try_cast({trimmed(text)} AS DOUBLE)"
    is_valid = (
        f"regexp_full_match({trimmed(text)}, '{NUMBER}') AND abs({value}) < 2147483648"
    )
    number = f"if({is_valid}, {value}, NULL)"
    return number if kind is FieldKind.REAL else f"trunc({number})::INT"


_STRICT_CELLS = {
    "assessment_date": "latest_sat_date",
    **{m.name: m.source for m in MEASURES},
}
_LOST = [
    f"({name} IS NULL AND {trimmed(source)} IS NOT NULL)::INT"
    for name, source in _STRICT_CELLS.items()
]

SCORES_STRICT_TYPED_SQL = f"""
SELECT row_id, {trimmed("cb_id")} AS cb_id,
    {parse_iso_date(trimmed("latest_sat_date"))} AS assessment_date,
    {comma_join(f"{_strict_cast(m.source, m.kind)} AS {m.name}" for m in MEASURES)},
    {" + ".join(_LOST)} AS malformed_cells
FROM feed_staged
"""

DUPLICATE_SCORES_REMOVAL_SQL = f"""
SELECT max(score_key) AS score_key, student_key, {comma_join(_SCORES)}, count(*) AS copies
FROM scores GROUP BY ALL
"""

ENROLMENT_HISTORY_SQL = f"""
WITH nights AS (
    SELECT cb_id, file_date, arg_max(school_code, row_id) AS school_code
    FROM ({typed_feed_query("feed_raw", "file_date")})
    WHERE cb_id IS NOT NULL AND school_code IS NOT NULL GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY cb_id ORDER BY file_date)
        - row_number() OVER (PARTITION BY cb_id, school_code ORDER BY file_date) AS run
    FROM nights),
spells AS (
    SELECT cb_id, school_code, run, min(file_date) AS valid_from, count(*) AS nights_seen
    FROM runs GROUP BY ALL)
SELECT cb_id, (row_number() OVER in_order)::INT AS spell_number, school_code,
    lag(school_code) OVER in_order AS previous_school_code, valid_from,
    lead(valid_from) OVER in_order AS valid_to, nights_seen
FROM spells WINDOW in_order AS (PARTITION BY cb_id ORDER BY valid_from)
"""

_FIRST_FILLED = comma_join(
    f"arg_min({column}, place) AS {column}"
    for column in (
        "last_name",
        "first_name",
        "middle_initial",
        "birth_date",
        "described",
    )
)

STUDENT_RECORDS_MERGE_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER person AS place, first(student_key) OVER person AS survivor
    FROM students
    LEFT JOIN (SELECT student_key, max(assessment_date) AS last_sat FROM scores GROUP BY ALL)
        USING (student_key)
    LEFT JOIN (SELECT student_key, student_key AS described FROM demographics) USING (student_key)
    WINDOW person AS (
        PARTITION BY cb_id, CASE WHEN {trimmed("cb_id")} IS NULL THEN student_key END
        ORDER BY last_sat DESC NULLS LAST, student_key DESC)),
persons AS (SELECT survivor, {_FIRST_FILLED}, count(*) AS members FROM ranked GROUP BY ALL),
moved AS (
    SELECT survivor, {comma_join(_SCORES)}, max(score_key) AS score_key
    FROM scores JOIN ranked USING (student_key) GROUP BY ALL)
SELECT students.student_key, cb_id, school_code, persons.* EXCLUDE (survivor, described),
    school_id, cohort_year, coalesce(score_count, 0) AS score_count, latest_total
FROM persons
JOIN students ON students.student_key = survivor
LEFT JOIN demographics ON demographics.student_key = described
LEFT JOIN (SELECT survivor, {_SCORES_IN_BRIEF.format("score_key")} FROM moved GROUP BY ALL)
    USING (survivor)
"""
