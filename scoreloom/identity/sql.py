"""DuckDB reference queries that give the expected output of the identity jobs in tests."""

from scoreloom.functions.sql import trimmed

IDENTITY_CONFLICTS_SQL = f"""
SELECT {trimmed("id")} AS cb_id, count(DISTINCT left({trimmed("birth_date")}, 10)) AS birth_dates,
    count(DISTINCT lower({trimmed("last_name")})) AS last_names,
    count(DISTINCT {trimmed("school_code")}) AS school_codes,
    count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS staged_rows
FROM (
    SELECT cb_id AS id, birth_date, last_name, school_code, true AS is_stored FROM students
    UNION ALL SELECT cb_id, birth_date, name_last, ai_code, false FROM feed_staged)
WHERE {trimmed("id")} IS NOT NULL
GROUP BY 1 HAVING greatest(birth_dates, last_names, school_codes) > 1
"""


def _capped_edit_distance(name: str) -> str:
    """Build SQL for edit distance capped at 2. DuckDB's levenshtein uses bytes, not characters."""
    a, b = f"lower(a.{name})", f"lower(b.{name})"
    a_variant, b_variant = (
        f"left({side}, i - 1) || substr({side}, i + 1)" for side in (a, b)
    )
    return f"""CASE WHEN {a} = {b} THEN 0 WHEN list_bool_or([
        {a_variant} = {b} OR {a} = {b_variant} OR {a_variant} = {b_variant}
        FOR i IN generate_series(1, greatest(length({a}), length({b})))]) THEN 1 ELSE 2 END"""


NEAR_DUPLICATE_STUDENTS_SQL = f"""
SELECT a.student_key AS left_key, b.student_key AS right_key, birth_date,
    {_capped_edit_distance("first_name")} + {_capped_edit_distance("last_name")} AS name_distance
FROM students a JOIN students b USING (birth_date)
WHERE left_key < right_key AND (a.cb_id = b.cb_id) IS NOT TRUE AND name_distance <= 1
"""

# Transitive closure of `uses` (node, link): all nodes reachable from each node, including itself.
_REACH = """
reach (node, reached) AS (
    SELECT node, node FROM uses
    UNION
    SELECT reach.node, far.node
    FROM reach JOIN uses near ON near.node = reached JOIN uses far ON far.link = near.link)
"""

STUDENT_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT {trimmed("cb_id")} AS node,
        unnest(['s' || {trimmed("secondary_id")}, 'e' || lower({trimmed("email")})]) AS link
    FROM feed_raw WHERE node IS NOT NULL),
{_REACH}
SELECT node AS cb_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""

SCHOOL_ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT {trimmed("ai_name")} AS node, nullif(ltrim({trimmed("ai_code")}, '0'), '') AS link,
        count(*) AS n
    FROM feed_raw WHERE node IS NOT NULL GROUP BY ALL),
{_REACH},
counted AS (SELECT *, (sum(n) OVER (PARTITION BY node))::BIGINT AS row_count FROM uses)
SELECT reach.node AS school_name,
    first(reached ORDER BY counted.row_count DESC, reached) AS canonical_name,
    max(counted.row_count) FILTER (reached = reach.node) AS row_count,
    count(DISTINCT reached) AS group_names, count(DISTINCT link) AS group_codes
FROM reach JOIN counted ON counted.node = reached GROUP BY ALL
"""
