"""DuckDB reference queries that give the tests the expected results of the quality checks."""

from scoreloom.functions.sql import (
    CLEANED_FEED,
    DATE_FORMATS,
    DELIVERED_RESULTS,
    parse_date_format,
    flag,
    comma_join,
    parse_iso_date,
    stripped,
    trimmed,
    typed_feed_query,
)
from scoreloom.reports.sql import LATEST_SCORES, MEASURED, RACE_ETHNICITY, race_label
from scoreloom.schema import (
    ADDRESS_FIELDS,
    FEED_COLUMNS,
    FIELDS,
    RACE_FLAGS,
    FieldKind,
    names,
    sources,
)

_STAGED = f"({typed_feed_query('feed_staged')})"
_BOXES = sources(RACE_FLAGS)
_CONTENT = f"[{comma_join(f"coalesce({column}, '')" for column in FEED_COLUMNS)}]"


def _cells(feed: str, columns) -> str:
    return f"(FROM {feed} UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({comma_join(columns)})))"


def _cell_count(sep: str) -> str:
    """Build SQL for a line's cell count: unquoted separators plus one, or null if quoting is malformed."""
    cell_pattern = f'("([^"]|"")*"|[^"{sep}][^{sep}]*|)'
    return f"""if(regexp_full_match(line_text, '{cell_pattern}({sep}{cell_pattern})*'),
        len(string_split(regexp_replace(
            '{sep}' || line_text, '{sep}"([^"]|"")*"', '{sep}', 'g'), '{sep}')) - 1, NULL)"""


FEED_FILE_AUDIT_SQL = f"""
WITH files AS (
    SELECT *, coalesce(string_split(lower(header_line), cell_separator), []) AS given,
        {list(FEED_COLUMNS)} AS expected,
        [list_position(given, name) FOR name IN expected IF list_contains(given, name)] AS places
    FROM feed_files),
shapes AS (
    SELECT file_id,
        if(cell_separator = ',', {_cell_count(",")}, {_cell_count("\t")}) - len(given) AS surplus,
        CASE WHEN line_text = '' THEN 'empty' WHEN surplus IS NULL THEN 'broken'
            WHEN surplus > 0 THEN 'long' WHEN surplus < 0 THEN 'short' ELSE 'whole' END AS shape
    FROM feed_lines JOIN files USING (file_id))
SELECT file_id,
    list_sort([name FOR name IN expected IF NOT list_contains(given, name)]) AS missing_columns,
    list_sort(list_distinct([name FOR name IN given IF NOT list_contains(expected, name)]))
        AS extra_columns,
    places <> list_sort(places) AS reordered,
    (SELECT count(*) FROM shapes WHERE file_id = files.file_id) AS line_count,
    {comma_join(
        f"(SELECT count(*) FROM shapes WHERE file_id = files.file_id AND shape = '{category}')"
        f" AS {category}_lines"
        for category in ("empty", "broken", "long", "short", "whole")
    )},
    EXISTS (FROM feed_files later WHERE later.file_date > files.file_date
        AND later.received_at < files.received_at) AS arrived_late
FROM files
"""

ALREADY_CLEANED_CHECK_SQL = f"""
SELECT file_date, count(*) AS row_count,
    count(*) FILTER (list_has_all(['0', '1'], boxes)) AS cleaned_rows,
    sum(len([box FOR box IN boxes IF box = '1']))::BIGINT AS flags_at_risk,
    count(*) FILTER ({stripped("latest_sat_grade")} IN ('11', '12', '13')) AS grades_at_risk,
    cleaned_rows = row_count AS already_cleaned
FROM (SELECT *, [{comma_join(map(stripped, _BOXES))}] AS boxes FROM feed_raw) GROUP BY file_date
"""

FEED_COLUMN_PROFILE_SQL = f"""
WITH cells AS (
    SELECT file_date, column_name, cell, nullif({trimmed("cell")}, '--') AS filled,
        count(filled) OVER (PARTITION BY file_date, column_name, filled) AS equals
    FROM {_cells("feed_raw", FEED_COLUMNS)})
SELECT file_date, column_name, count(*) AS row_count,
    count(*) FILTER ({trimmed("cell")} IS NULL) AS blank_cells,
    count(*) FILTER ({trimmed("cell")} = '--') AS marker_cells,
    count(DISTINCT filled) AS distinct_values,
    first(filled ORDER BY equals DESC, filled) AS top_value, max(equals) AS top_count,
    max(length(coalesce(cell, '')))::INT AS max_length
FROM cells GROUP BY ALL
"""

DATE_FORMAT_CENSUS_SQL = rf"""
WITH spelt AS (
    SELECT *, CASE
        WHEN bare IN ('', '--') THEN 'missing'
        WHEN {parse_iso_date("bare")} IS NOT NULL THEN 'iso_date'
        WHEN {parse_iso_date("(bare || '-01')")} IS NOT NULL THEN 'iso_month'
        WHEN regexp_full_match(bare, '\d\d\d\d-\d\d(-\d\d)?') THEN 'iso_impossible'
        {" ".join(f"WHEN {parse_date_format('bare', fmt)} IS NOT NULL THEN '{fmt}'" for fmt in DATE_FORMATS)}
        ELSE 'unparsed' END AS spelling
    FROM (
        SELECT file_date, column_name, {stripped("cell")} AS bare
        FROM {_cells("feed_raw", ["birth_date", "latest_sat_date", "grad_date"])}))
SELECT file_date, column_name, spelling, count(*) AS cell_count,
    min(bare) FILTER (spelling <> 'missing') AS least_value
FROM spelt GROUP BY ALL
"""

_CODED = ["gender", "latest_sat_grade", *_BOXES]

CODE_MAPPING_AUDIT_SQL = f"""
SELECT column_name, raw_value, cleaned_value,
    cleaned_value IN ('', '0') AND raw_value NOT IN ('', '--') AS defaulted,
    count(*) AS cell_count, min(file_date) AS first_file_date, max(file_date) AS last_file_date
FROM (SELECT row_id, column_name, {stripped("cell")} AS raw_value FROM {_cells("feed_raw", _CODED)})
JOIN (SELECT *, cell AS cleaned_value FROM {_cells(CLEANED_FEED, _CODED)})
    USING (row_id, column_name)
GROUP BY ALL
"""

_CLEAN_CELL = {
    FieldKind.INTEGER: (
        "number",
        r"regexp_full_match(cell, ' *[+-]?\d{1,9}(\.0+)? *')",
    ),
    FieldKind.REAL: ("number", r"regexp_full_match(cell, ' *[+-]?\d{1,9}(\.\d+)? *')"),
    FieldKind.FLAG: ("flag", f"{flag('cell')} IS NOT NULL"),
    FieldKind.DATE: ("date", f"{parse_iso_date('cell')} IS NOT NULL"),
}

CONVERSION_LOSS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{field.source}' AS column_name, '{kind_name}' AS kind,
        count(*) FILTER (blank) AS blank_cells, count(*) FILTER (clean) AS clean_cells,
        count(*) FILTER (NOT blank AND NOT clean) AS suspect_cells,
        first(cell ORDER BY equals DESC, cell) FILTER (NOT blank AND NOT clean) AS top_suspect_value
    FROM (
        SELECT *, {trimmed("cell")} IS NULL AS blank, {is_valid} AS clean,
            count(*) OVER (PARTITION BY cell) AS equals
        FROM (SELECT {field.source} AS cell FROM feed_staged))"""
    for kind, (kind_name, is_valid) in _CLEAN_CELL.items()
    for field in FIELDS.values()
    if field.kind is kind and field.source != "grad_date"
)

DELIVERY_OVERLAP_SQL = f"""
WITH classed AS (
    SELECT file_date, CASE
        WHEN row_id > min(row_id) OVER (PARTITION BY content, file_date) THEN 'repeated'
        WHEN file_date > min(file_date) OVER (PARTITION BY content) THEN 'resent'
        WHEN id IS NULL THEN 'unkeyed'
        WHEN file_date > min(file_date) OVER (PARTITION BY id) THEN 'known_student'
        ELSE 'new_student' END AS class
    FROM (SELECT *, {_CONTENT} AS content, {trimmed("cb_id")} AS id FROM feed_raw))
SELECT file_date, count(*) AS row_count,
    {comma_join(
        f"count(*) FILTER (class = '{category}') AS {category}_rows"
        for category in ("repeated", "resent", "unkeyed", "known_student", "new_student")
    )}
FROM classed GROUP BY ALL
"""

REPORTING_LAG_SQL = f"""
SELECT test_date, count(*) AS result_count, min(days) AS min_lag_days,
    median(days) AS median_lag_days, max(days) AS max_lag_days,
    count(*) FILTER (days > 30) AS late_results
FROM (
    SELECT test_date, (min(file_date) - test_date)::INT AS days FROM {DELIVERED_RESULTS}
    WHERE cb_id IS NOT NULL AND test_date IS NOT NULL GROUP BY cb_id, test_date)
GROUP BY ALL
"""

DELIVERY_SCORE_DRIFT_SQL = f"""
WITH totals AS (SELECT file_date, total FROM {DELIVERED_RESULTS} WHERE total IS NOT NULL),
compared AS (
    SELECT night, total, if(file_date = night, total, NULL) AS tonight,
        if(file_date < night, total, NULL) AS earlier
    FROM totals JOIN (SELECT DISTINCT file_date AS night FROM totals) ON file_date <= night),
shares AS (
    SELECT *, count(tonight) OVER upward / count(tonight) OVER whole
        - count(earlier) OVER upward / nullif(count(earlier) OVER whole, 0) AS apart
    FROM compared
    WINDOW whole AS (PARTITION BY night), upward AS (PARTITION BY night ORDER BY total))
SELECT night AS file_date, count(tonight) AS total_count, avg(tonight) AS avg_total,
    count(earlier) AS earlier_count, avg(earlier) AS earlier_avg_total, max(abs(apart)) AS distance
FROM shares GROUP BY ALL
"""

SCORE_REVISIONS_SQL = f"""
SELECT row_id, cb_id, test_date, file_date,
    lag(total) OVER (PARTITION BY cb_id, test_date ORDER BY file_date, row_id) AS old_total,
    total AS new_total, coalesce({flag("latest_sat_revised")} = 1, false) AS marked_revised
FROM {DELIVERED_RESULTS} WHERE cb_id IS NOT NULL AND test_date IS NOT NULL AND total IS NOT NULL
QUALIFY old_total <> new_total
"""

EITHER_KEY_MATCHES_SQL = f"""
SELECT student_key, count(*) FILTER (by_id) AS id_matches,
    count(*) FILTER (by_school) AS school_matches, count(row_id) AS any_matches,
    first(row_id ORDER BY assessment_date DESC NULLS LAST, row_id DESC) AS latest_row_id,
    first(by_id IS TRUE ORDER BY assessment_date DESC NULLS LAST, row_id DESC)
        FILTER (row_id IS NOT NULL) AS latest_is_own
FROM (
    SELECT *, students.cb_id = staged.cb_id AS by_id,
        students.school_code = staged.school_code AS by_school
    FROM students LEFT JOIN {_STAGED} staged
        ON students.cb_id = staged.cb_id OR students.school_code = staged.school_code)
GROUP BY ALL
"""

DELETE_PREVIEW_SQL = f"""
WITH staged AS {_STAGED}
SELECT student_key,
    CASE WHEN by_id AND by_school THEN 'both' WHEN by_id THEN 'cb_id' ELSE 'school_code' END
        AS matched_by,
    (SELECT count(*) FROM scores WHERE student_key = pupil.student_key) AS stored_scores,
    (SELECT count(*) FROM scores WHERE student_key = pupil.student_key AND NOT EXISTS (
        FROM staged WHERE cb_id = pupil.cb_id AND assessment_date = scores.assessment_date)
    ) AS scores_lost
FROM (
    SELECT *, cb_id IN (SELECT cb_id FROM staged) AS by_id,
        school_code IN (SELECT school_code FROM staged) AS by_school
    FROM students) pupil
WHERE by_id OR by_school
"""

_WATCHED = ("gender", "school_id", "phone", "email", "aggregate_race_ethnicity")

DEMOGRAPHICS_CHANGES_SQL = f"""
WITH latest AS (
    SELECT DISTINCT ON (cb_id) * FROM {_STAGED}
    ORDER BY assessment_date DESC NULLS LAST, row_id DESC)
""" + " UNION ALL ".join(
    f"""SELECT student_key, '{column}' AS column_name, demographics.{column} AS old_value,
        latest.{column} AS new_value, CASE WHEN old_value IS NULL THEN 'filled'
            WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END AS change_kind, row_id
    FROM students JOIN demographics USING (student_key) JOIN latest USING (cb_id)
    WHERE old_value IS DISTINCT FROM new_value"""
    for column in (*_WATCHED, *names(ADDRESS_FIELDS))
)

STAGED_ROW_QUARANTINE_SQL = f"WITH staged AS {_STAGED}" + " UNION ALL ".join(
    f"SELECT row_id, '{reason}' AS reason FROM {from_clause}"
    for reason, from_clause in {
        "no_keys": "staged WHERE cb_id IS NULL AND school_code IS NULL",
        "no_student_id": "staged WHERE cb_id IS NULL AND school_code IS NOT NULL",
        "no_school_name": "staged WHERE school_name IS NULL",
        "no_result": "staged WHERE NOT has_result",
        "several_schools": """staged own WHERE EXISTS (
            FROM staged WHERE cb_id = own.cb_id
            AND school_code IS DISTINCT FROM own.school_code)""",
        "repeated_row": f"feed_staged QUALIFY row_id > min(row_id) OVER (PARTITION BY {_CONTENT})",
    }.items()
)

ORPHAN_ROWS_SQL = """
SELECT 'scores' AS table_name, 'student_key' AS column_name, student_key, score_key,
    NULL::VARCHAR AS school_id
FROM scores WHERE student_key NOT IN (SELECT student_key FROM students)
UNION ALL SELECT 'demographics', 'student_key', student_key, NULL, NULL
FROM demographics WHERE student_key NOT IN (SELECT student_key FROM students)
UNION ALL SELECT 'demographics', 'school_id', student_key, NULL, school_id
FROM demographics WHERE school_id NOT IN (SELECT school_id FROM schools)
"""

SCORE_RULE_VIOLATIONS_SQL = f"""
SELECT score_key, measure AS rule_name, student_key, points AS found_value
FROM {MEASURED} WHERE points NOT BETWEEN low AND high
UNION ALL
SELECT score_key, 'total_not_sum', student_key,
    total_score::DOUBLE - ebrw_score - math_section_score AS excess
FROM scores WHERE excess <> 0
"""

DATE_RULE_VIOLATIONS_SQL = f"""
WITH dated AS (
    SELECT *, {parse_iso_date("assessment_date")} AS tested,
        {parse_iso_date("(graduation_date || '-01')")} AS graduated,
        score_key IN (SELECT score_key FROM {LATEST_SCORES}) AS is_latest
    FROM scores JOIN students USING (student_key) LEFT JOIN demographics USING (student_key))
""" + " UNION ALL ".join(
    f"""SELECT score_key, '{rule}' AS rule_name, student_key, assessment_date, is_latest
    FROM dated WHERE {condition}"""
    for rule, condition in {
        "unreadable_date": "assessment_date IS NOT NULL AND tested IS NULL",
        "before_birth": f"tested < {parse_iso_date('birth_date')}",
        "after_graduation": "date_trunc('month', tested) > graduated",
    }.items()
)

RACE_CODE_CONSISTENCY_SQL = f"""
WITH implied AS (
    SELECT *, [code FOR code IN [
            if(american_indian_alaskan = 1, 1, 0), if(asian = 1, 2, 0),
            if(african_american = 1, 3, 0), if(hawaiian_pacific_islander = 1, 8, 0),
            if(white = 1, 9, 0), if(other = 1, 10, 0)
        ] IF code > 0] AS ticked,
        CASE WHEN 1 IN (cuban, mexican, puerto_rican, hispanic_latino) THEN 4
            WHEN len(ticked) = 0 THEN 0 WHEN len(ticked) = 1 THEN ticked[1]
            ELSE 12 END AS implied_code
    FROM demographics)
SELECT race_ethnicity, implied_label, count(*) AS student_count,
    race_ethnicity = implied_label AS agrees
FROM (
    SELECT {RACE_ETHNICITY} AS race_ethnicity, {race_label("implied_code")} AS implied_label
    FROM implied)
GROUP BY ALL
"""
