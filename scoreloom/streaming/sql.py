"""DuckDB reference queries used in tests for the expected final output of each streaming job."""

from scoreloom.functions.sql import (
    CLEANED_FEED,
    DELIVERED_RESULTS,
    trimmed,
    typed_feed_query,
)
from scoreloom.plans.sql import roster_after_load_by_id
from scoreloom.reports.sql import rounded_mean, rounded_shares

_TYPED_FEED = f"({typed_feed_query(CLEANED_FEED, 'file_date')})"

_LATEST_RESULTS = f"""(
    SELECT DISTINCT ON (cb_id) *, count(*) OVER (PARTITION BY cb_id) AS rows_seen
    FROM {_TYPED_FEED} WHERE cb_id IS NOT NULL AND has_result
    ORDER BY assessment_date DESC NULLS LAST, file_date DESC, row_id DESC)"""

STREAM_NIGHTLY_IMPORT_SQL = f"""
WITH staged AS (FROM {_TYPED_FEED} QUALIFY file_date = max(file_date) OVER (PARTITION BY cb_id))
{roster_after_load_by_id("file_date")}
"""

STREAM_LATEST_SCORE_SQL = f"""
SELECT cb_id, row_id, file_date, assessment_date, total_score, ebrw_score, math_section_score,
    rows_seen
FROM {_LATEST_RESULTS}
"""

STREAM_SCHOOL_PERFORMANCE_SQL = f"""
SELECT school_name, cohort_year, count(*) AS students_assessed,
    {rounded_mean("total_score")} AS avg_total_score, {rounded_shares(1200, 1400, 1500)}
FROM {_LATEST_RESULTS} WHERE total_score IS NOT NULL GROUP BY ALL
"""

STREAM_DISTINCT_RESULTS_SQL = f"""
SELECT DISTINCT cb_id, test_date, total AS total_score FROM {DELIVERED_RESULTS}
WHERE cb_id IS NOT NULL AND test_date IS NOT NULL AND total IS NOT NULL
"""

STREAM_ARRIVAL_MONITOR_SQL = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS window_start, file_date,
    count(*) AS row_count, count(*) FILTER ({trimmed("cb_id")} IS NULL) AS unkeyed_rows,
    count(*) FILTER ({trimmed("latest_sat_total")} IS NULL) AS rows_without_total,
    window_start::DATE > file_date AS is_late
FROM feed_raw GROUP BY 1, 2
"""

STREAM_THRESHOLD_ALERTS_SQL = f"""
SELECT DISTINCT cb_id, threshold, stored_best
FROM (
    SELECT cb_id, max(total_score) AS stored_best FROM students JOIN scores USING (student_key)
    WHERE total_score BETWEEN 400 AND 1600 GROUP BY ALL)
JOIN {DELIVERED_RESULTS} USING (cb_id)
JOIN (VALUES (1200), (1400), (1500)) AS cuts (threshold)
    ON stored_best < threshold AND total >= threshold
"""
