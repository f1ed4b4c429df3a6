"""DuckDB reference queries that produce the expected report results for the tests."""

from scoreloom.functions.sql import (
    CLEANED_FEED,
    comma_join,
    parse_iso_date,
    rounded_ratio,
    trimmed,
    typed_feed_query,
)
from scoreloom.plans.sql import LOAD_STEPS
from scoreloom.schema import MEASURES, RACE_FLAGS, SKILLS, names

LATEST_SCORES = """(
    SELECT DISTINCT ON (student_key) * FROM scores
    ORDER BY assessment_date DESC NULLS LAST, score_key DESC)"""

SITTINGS = f"""(
    SELECT *, (row_number() OVER (PARTITION BY student_key ORDER BY test_date))::INT AS attempt
    FROM (
        SELECT DISTINCT ON (student_key, assessment_date) *,
            {parse_iso_date("assessment_date")} AS test_date
        FROM scores WHERE total_score BETWEEN 400 AND 1600 AND test_date IS NOT NULL
        ORDER BY score_key DESC))"""


def race_label(code: str) -> str:
    return f"coalesce((SELECT race_label FROM race_codes WHERE race_code = {code}), 'Unknown')"


RACE_ETHNICITY = race_label(
    r"""try_cast(coalesce(nullif(
        regexp_extract(aggregate_race_ethnicity, '^[\t-\r ]*([+-]?\d+)', 1), ''), '0') AS BIGINT)"""
)

_ASSESSED = f"""(
    SELECT *, {RACE_ETHNICITY} AS race_ethnicity
    FROM students JOIN {LATEST_SCORES} USING (student_key)
    LEFT JOIN demographics USING (student_key) LEFT JOIN schools USING (school_id)
    WHERE total_score IS NOT NULL)"""

PLACED_STUDENTS = (
    f"(FROM {_ASSESSED} WHERE school_name IS NOT NULL AND cohort_year IS NOT NULL)"
)


def rounded_mean(measure: str) -> str:
    """Return SQL for a rounded mean, scaling by 1000 first so that half points become integers."""
    return rounded_ratio(
        f"sum(({measure} * 1000.0::DOUBLE)::HUGEINT)", f"1000 * count({measure})"
    )


def rounded_shares(*thresholds: int) -> str:
    return comma_join(
        f"{rounded_ratio(f'100 * count_if(total_score >= {threshold})', 'count(*)')} AS pct_{threshold}_or_above"
        for threshold in thresholds
    )


def _summary_metrics(*thresholds: int) -> str:
    pct_exprs = [
        f"avg(100 * (total_score >= {threshold})::INT) AS pct_{threshold}_or_above"
        for threshold in thresholds
    ]
    return comma_join(
        [
            "count(*) AS students_assessed",
            "avg(total_score) AS avg_total_score",
            *pct_exprs,
        ]
    )


_SECTION_MEANS = f"""count(*) AS students_assessed,
    {rounded_mean("total_score")} AS avg_total_score,
    {rounded_mean("ebrw_score")} AS avg_ebrw_score,
    {rounded_mean("math_section_score")} AS avg_math_score"""

STUDENT_LATEST_SCORE_SQL = f"""
SELECT * RENAME (school_code AS student_code) FROM students JOIN {LATEST_SCORES} USING (student_key)
"""

STUDENT_PROFILE_SQL = f"""
SELECT * EXCLUDE (school_id, score_key) RENAME (school_code AS student_code)
FROM students LEFT JOIN demographics USING (student_key) LEFT JOIN schools USING (school_id)
LEFT JOIN {LATEST_SCORES} USING (student_key)
"""

SCHOOL_PERFORMANCE_SQL = f"""
SELECT school_name, cohort_year, {_SECTION_MEANS},
    {rounded_mean("reading_test_score")} AS avg_reading_score,
    {rounded_mean("writing_language_score")} AS avg_writing_language_score,
    {rounded_mean("math_test_score")} AS avg_math_test_score,
    {rounded_shares(1200, 1400, 1500)}
FROM {_ASSESSED} GROUP BY ALL ORDER BY cohort_year NULLS FIRST, school_name NULLS FIRST
"""

RACE_PERFORMANCE_SQL = f"""
SELECT race_ethnicity, cohort_year, {_SECTION_MEANS}, {rounded_shares(1200, 1400)}
FROM {_ASSESSED} GROUP BY ALL ORDER BY race_ethnicity, cohort_year NULLS FIRST
"""

GENDER_PERFORMANCE_SQL = f"""
SELECT gender, cohort_year, {_SECTION_MEANS}, {rounded_shares(1200, 1400)}
FROM {_ASSESSED} GROUP BY ALL ORDER BY cohort_year NULLS FIRST, gender NULLS FIRST
"""

SCHOOL_EQUITY_GAP_SQL = f"""
WITH parts AS (
    SELECT school_name, cohort_year, race_ethnicity, sum(total_score) AS points, count(*) AS n
    FROM {_ASSESSED} GROUP BY ALL),
wholes AS (
    SELECT school_name, cohort_year, sum(points) AS all_points, sum(n) AS all_n
    FROM parts GROUP BY ALL)
SELECT school_name, cohort_year, race_ethnicity, points / n AS race_avg_total_score,
    all_points / all_n AS school_avg_total_score,
    {rounded_ratio("points * all_n - all_points * n", "n * all_n")} AS score_gap_vs_school_average,
    n AS students_in_group
FROM parts LEFT JOIN wholes USING (school_name, cohort_year)
ORDER BY cohort_year NULLS FIRST, school_name NULLS FIRST, race_ethnicity
"""

PUBLISH_REPORTING_VIEWS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS view_name, count(*) AS row_count,
        coalesce(sum({student_count_expr}), 0)::BIGINT AS students_covered FROM ({report_sql})"""
    for name, report_sql, student_count_expr in (
        ("student_latest_score", STUDENT_LATEST_SCORE_SQL, "1"),
        ("student_profile", STUDENT_PROFILE_SQL, "1"),
        ("school_performance", SCHOOL_PERFORMANCE_SQL, "students_assessed"),
        ("race_performance", RACE_PERFORMANCE_SQL, "students_assessed"),
        ("gender_performance", GENDER_PERFORMANCE_SQL, "students_assessed"),
        ("school_equity_gap", SCHOOL_EQUITY_GAP_SQL, "students_in_group"),
    )
)

REPORT_REFRESH_AFTER_IMPORT_SQL = f"""
WITH {LOAD_STEPS},
students_afterwards AS (
    SELECT school_id, cohort_year, total_score
    FROM {_ASSESSED} ANTI JOIN removed USING (student_key)
    UNION ALL (
        SELECT DISTINCT ON (new_key) school_id, cohort_year, total_score
        FROM added_scores LEFT JOIN added_demographics USING (new_key)
        ORDER BY assessment_date DESC NULLS LAST, added_scores.row_id DESC)),
was AS (
    SELECT school_name, cohort_year, count(*) AS n, {rounded_mean("total_score")} AS mean
    FROM {_ASSESSED} GROUP BY ALL),
now AS (
    SELECT school_name, cohort_year, count(*) AS n, {rounded_mean("total_score")} AS mean
    FROM students_afterwards
    LEFT JOIN (FROM kept_schools UNION ALL FROM added_schools) USING (school_id)
    WHERE total_score IS NOT NULL GROUP BY ALL)
SELECT coalesce(was.school_name, now.school_name) AS school_name,
    coalesce(was.cohort_year, now.cohort_year) AS cohort_year,
    coalesce(was.n, 0) AS students_before, coalesce(now.n, 0) AS students_after,
    was.mean AS avg_total_before, now.mean AS avg_total_after,
    CASE WHEN was.n IS NULL THEN 'added' WHEN now.n IS NULL THEN 'removed'
        WHEN was.n = now.n AND was.mean = now.mean THEN 'same' ELSE 'changed' END AS change_kind
FROM was FULL JOIN now ON was.school_name IS NOT DISTINCT FROM now.school_name
    AND was.cohort_year IS NOT DISTINCT FROM now.cohort_year
"""

DISTRICT_PERFORMANCE_FROM_FEED_SQL = f"""
SELECT CASE grouping(district_name, school_name)
        WHEN 0 THEN 'school' WHEN 1 THEN 'district' ELSE 'all' END AS grain,
    cohort_year, district_name, school_name, {_summary_metrics(1200)}
FROM (
    SELECT DISTINCT ON (cb_id) *
    FROM ({typed_feed_query(CLEANED_FEED, "file_date", f"{trimmed('district_name')} AS district_name")})
    WHERE cb_id IS NOT NULL ORDER BY assessment_date DESC NULLS LAST, file_date DESC, row_id DESC)
WHERE total_score IS NOT NULL
GROUP BY cohort_year, ROLLUP (district_name, school_name)
"""

REPORT_COVERAGE_SQL = f"""
WITH judged AS (
    SELECT school_name, cohort_year, CASE
        WHEN total_score IS NOT NULL THEN 'assessed'
        WHEN student_key NOT IN (SELECT student_key FROM scores) THEN 'without_scores'
        WHEN student_key IN (SELECT student_key FROM scores WHERE total_score IS NOT NULL)
            THEN 'total_hidden'
        ELSE 'without_total' END AS standing
    FROM ({STUDENT_PROFILE_SQL}))
SELECT school_name, cohort_year, count(*) AS student_count,
    count(*) FILTER (standing = 'assessed') AS assessed,
    count(*) FILTER (standing = 'without_scores') AS without_scores,
    count(*) FILTER (standing = 'total_hidden') AS total_hidden,
    count(*) FILTER (standing = 'without_total') AS without_total,
    100 * assessed / student_count AS pct_assessed
FROM judged GROUP BY school_name, cohort_year
"""

PERFORMANCE_CUBE_SQL = f"""
SELECT grouping(school_name, cohort_year, gender, race_ethnicity)::INT AS summed_over,
    school_name, cohort_year, gender, race_ethnicity, {_summary_metrics(1200, 1400)}
FROM {_ASSESSED} GROUP BY CUBE (school_name, cohort_year, gender, race_ethnicity)
HAVING count(*) > 0
"""

SCORE_DISTRIBUTION_SQL = f"""
SELECT DISTINCT cohort_year, total_score,
    count(*) OVER (PARTITION BY cohort_year, total_score) AS student_count,
    count(*) OVER downward AS at_or_above, 100 * cume_dist() OVER downward AS pct_at_or_above
FROM {_ASSESSED} WINDOW downward AS (PARTITION BY cohort_year ORDER BY total_score DESC)
"""

SCHOOL_SCORE_QUARTILES_SQL = f"""
SELECT school_name, cohort_year, count(*) AS students_assessed, min(total_score) AS min_total,
    quantile_cont(total_score, 0.25) AS q1_total, quantile_cont(total_score, 0.5) AS median_total,
    quantile_cont(total_score, 0.75) AS q3_total, max(total_score) AS max_total,
    stddev_samp(total_score) AS stddev_total
FROM {_ASSESSED} GROUP BY ALL
"""


def _percentile_rank(partition_by: str, order_by: str) -> str:
    window_spec = f"(PARTITION BY {partition_by} ORDER BY {order_by})"
    below_plus_cumulative = (
        f"rank() OVER {window_spec} - 1 + count(*) OVER {window_spec}"
    )
    return (
        f"50 * ({below_plus_cumulative}) / count(*) OVER (PARTITION BY {partition_by})"
    )


STUDENT_PERCENTILE_RANKS_SQL = f"""
SELECT student_key, school_name, cohort_year, total_score,
    {_percentile_rank("cohort_year", "total_score")} AS cohort_percentile,
    {_percentile_rank("cohort_year, school_name", "total_score")} AS school_percentile
FROM {_ASSESSED}
"""

TOP_STUDENTS_PER_SCHOOL_SQL = f"""
SELECT student_key, cb_id, school_name, cohort_year, total_score,
    (rank() OVER (PARTITION BY school_name, cohort_year ORDER BY total_score DESC))::INT
        AS school_rank
FROM {PLACED_STUDENTS} WHERE total_score BETWEEN 400 AND 1600 QUALIFY school_rank <= 10
"""

SCHOOL_RANK_TREND_SQL = f"""
WITH ranked AS (
    SELECT *, (rank() OVER (PARTITION BY cohort_year ORDER BY avg_total_score DESC))::INT
        AS cohort_rank
    FROM (SELECT school_name, cohort_year, {_summary_metrics()} FROM {PLACED_STUDENTS} GROUP BY ALL)
    WHERE students_assessed >= 10)
SELECT now.*, was.avg_total_score AS previous_avg_total, was.cohort_rank AS previous_rank,
    now.avg_total_score - was.avg_total_score AS avg_change
FROM ranked now LEFT JOIN ranked was
    ON was.school_name = now.school_name AND was.cohort_year = now.cohort_year::BIGINT - 1
"""

SCHOOL_PERFORMANCE_AS_OF_SQL = f"""
WITH dated AS (
    SELECT *, year({parse_iso_date("assessment_date")})::INT AS test_year
    FROM scores SEMI JOIN students USING (student_key) WHERE test_year IS NOT NULL),
standing AS (
    SELECT DISTINCT ON (as_of_year, student_key) *
    FROM dated JOIN (SELECT DISTINCT test_year AS as_of_year FROM dated) ON test_year <= as_of_year
    ORDER BY assessment_date DESC, score_key DESC)
SELECT as_of_year, school_name, cohort_year, {_summary_metrics(1200)}
FROM standing LEFT JOIN demographics USING (student_key) LEFT JOIN schools USING (school_id)
WHERE total_score IS NOT NULL GROUP BY ALL
"""

SUBSCORE_GAPS_SQL = f"""
SELECT school_name, cohort_year, skill, count(*) AS student_count, avg(points) AS school_avg,
    any_value(everyone) AS cohort_avg, school_avg - cohort_avg AS skill_gap
FROM (
    SELECT *, avg(points) OVER (PARTITION BY cohort_year, skill) AS everyone
    FROM {_ASSESSED} UNPIVOT (points FOR skill IN ({comma_join(names(SKILLS))}))
    WHERE points BETWEEN 1 AND 15)
GROUP BY school_name, cohort_year, skill
"""

SCALES = f"""(
    VALUES {comma_join(f"('{m.name}', {m.scale[0]}, {m.scale[1]})" for m in MEASURES)}
    ) AS scales (measure, low, high)"""

# Scores unpivoted to one row per non-null measure, with the lower and upper bounds of its scale.
MEASURED = f"""(
    FROM (
        FROM (SELECT score_key, student_key,
            {comma_join(f"{m}::DOUBLE AS {m}" for m in names(MEASURES))}
            FROM scores)
        UNPIVOT (points FOR measure IN ({comma_join(names(MEASURES))})))
    JOIN {SCALES} USING (measure))"""

SCORE_CORRELATIONS_SQL = f"""
WITH usable AS (FROM {MEASURED} WHERE points BETWEEN low AND high),
observed AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS n,
        if(count(DISTINCT a.points) > 1 AND count(DISTINCT b.points) > 1,
            corr(a.points, b.points), NULL) AS correlation
    FROM usable a JOIN usable b USING (score_key) GROUP BY ALL)
SELECT measure_a, measure_b, coalesce(n, 0) AS pair_count, correlation
FROM (SELECT measure AS measure_a FROM {SCALES})
JOIN (SELECT measure AS measure_b FROM {SCALES}) ON measure_a < measure_b
LEFT JOIN observed USING (measure_a, measure_b)
"""

SUPERSCORES_SQL = f"""
SELECT student_key, count(*) AS sittings,
    max(ebrw_score) FILTER (ebrw_score BETWEEN 200 AND 800) AS best_ebrw,
    max(math_section_score) FILTER (math_section_score BETWEEN 200 AND 800) AS best_math,
    best_ebrw + best_math AS superscore, max(total_score) AS best_total,
    arg_max(total_score, attempt) AS latest_total, superscore - latest_total AS gain_over_latest
FROM {SITTINGS} GROUP BY student_key
"""

SCHOOL_GENDER_GAP_SQL = f"""
SELECT school_name, cohort_year, count(f) AS female_students, count(m) AS male_students,
    avg(f) AS female_avg_total, avg(m) AS male_avg_total, avg(f) - avg(m) AS score_gap,
    score_gap / nullif(sqrt(
        (var_pop(f) * count(f) + var_pop(m) * count(m)) / nullif(count(*) - 2, 0)), 0)
        AS effect_size
FROM (
    SELECT *, if(gender = 'F', total_score, NULL) AS f, if(gender = 'M', total_score, NULL) AS m
    FROM {_ASSESSED} WHERE gender IN ('F', 'M'))
GROUP BY school_name, cohort_year
"""

RACE_FLAG_PERFORMANCE_SQL = f"""
SELECT flag_name, cohort_year, {_summary_metrics(1200, 1400)}
FROM {_ASSESSED} UNPIVOT (ticked FOR flag_name IN ({comma_join(names(RACE_FLAGS))}))
WHERE ticked = 1 GROUP BY ALL
"""

EQUITY_GAP_SIGNIFICANCE_SQL = f"""
WITH compared AS (
    SELECT labels.*,
        if(pupil.race_ethnicity = labels.race_ethnicity, total_score, NULL) AS own,
        if(pupil.race_ethnicity <> labels.race_ethnicity, total_score, NULL) AS rest
    FROM (SELECT DISTINCT school_name, cohort_year, race_ethnicity FROM {PLACED_STUDENTS}) labels
    JOIN {PLACED_STUDENTS} pupil USING (school_name, cohort_year))
SELECT school_name, cohort_year, race_ethnicity, count(own) AS group_students,
    count(rest) AS rest_students, avg(own) - avg(rest) AS gap_vs_rest,
    sqrt(var_samp(own) / count(own) + var_samp(rest) / count(rest)) AS standard_error,
    gap_vs_rest / nullif(standard_error, 0) AS t_value
FROM compared GROUP BY school_name, cohort_year, race_ethnicity
HAVING count(own) >= 2 AND count(rest) >= 2
"""

GAP_WITHIN_BETWEEN_SCHOOLS_SQL = f"""
SELECT cohort_year, race_ethnicity, count(*) AS students_in_group,
    avg(total_score - cohort_mean) AS total_gap,
    avg(total_score - school_mean) AS within_school_gap,
    total_gap - within_school_gap AS between_school_gap
FROM (
    SELECT *, avg(total_score) OVER (PARTITION BY cohort_year) AS cohort_mean,
        avg(total_score) OVER (PARTITION BY cohort_year, school_name) AS school_mean
    FROM {PLACED_STUDENTS})
GROUP BY cohort_year, race_ethnicity
"""

_RETAKES = f"""(
    SELECT now.student_key, now.attempt, was.total_score AS previous_total,
        now.total_score AS latest_total, now.test_date - was.test_date AS days
    FROM {SITTINGS} now
    JOIN {SITTINGS} was ON was.student_key = now.student_key AND was.attempt = now.attempt - 1)"""

RETAKE_GAINS_SQL = f"""
SELECT attempt, previous_total // 100 * 100 AS previous_band, count(*) AS retakes,
    avg(latest_total - previous_total) AS avg_gain,
    avg(100 * (latest_total > previous_total)::INT) AS pct_improved, avg(days) AS avg_days_between,
    count(*) FILTER (previous_total < 1200 AND latest_total >= 1200) AS crossed_1200
FROM {_RETAKES} GROUP BY ALL
"""

STUDENT_GROWTH_PERCENTILES_SQL = f"""
SELECT student_key, previous_total, latest_total,
    count(*) OVER (PARTITION BY previous_total) AS peer_count,
    {_percentile_rank("previous_total", "latest_total")} AS growth_percentile
FROM (SELECT DISTINCT ON (student_key) * FROM {_RETAKES} ORDER BY attempt DESC)
"""
