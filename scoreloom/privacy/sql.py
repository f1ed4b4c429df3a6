"""DuckDB reference query that defines the expected output of the public report in tests."""

from scoreloom.reports.sql import PLACED_STUDENTS, rounded_mean, rounded_shares

PUBLIC_EQUITY_REPORT_SQL = f"""
SELECT school_name, cohort_year, race_ethnicity, n < 10 AS suppressed,
    if(suppressed, NULL, n) AS students_in_group, if(suppressed, NULL, mean) AS avg_total_score,
    if(suppressed, NULL, pct_1200_or_above) AS pct_1200_or_above
FROM (
    SELECT school_name, cohort_year, race_ethnicity, count(*) AS n,
        {rounded_mean("total_score")} AS mean, {rounded_shares(1200)}
    FROM {PLACED_STUDENTS} GROUP BY ALL)
"""
