"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``quality``."""

from stopledger.plans.sql_terms import (
    IS_CURRENT_SNAPSHOT,
    LISTING_CTES,
    is_not_blank_sql,
    strip_sql,
    is_valid_position_sql,
)

CLEAN_SNAPSHOTS = f"WITH {LISTING_CTES} SELECT snapshot_date, code, row_id, bare_name AS name, street, lat, lon FROM stops"

NORMALIZE_CODES = f"""
WITH {LISTING_CTES}
SELECT raw_code, code, count(*) AS row_count FROM listed WHERE raw_code IS NOT NULL GROUP BY ALL"""

DUPLICATE_CODES = f"""
WITH {LISTING_CTES}
SELECT snapshot_date, code, count(*) AS copies, count(DISTINCT raw_code) AS spellings,
    count(DISTINCT [{strip_sql("name")}]) AS distinct_names, max(row_id) AS kept_row_id,
    last({strip_sql("name")} ORDER BY row_id) AS kept_name
FROM listed WHERE code IS NOT NULL GROUP BY snapshot_date, code HAVING copies > 1"""

SNAPSHOT_QUALITY = f"""
WITH {LISTING_CTES}
SELECT snapshot_date, count(*) AS row_count, count(*) - count(code) AS invalid_codes,
    count(*) FILTER (code <> raw_code) AS respelled_codes, count(code) - count(DISTINCT code) AS surplus_rows,
    count(*) FILTER (NOT {is_not_blank_sql("name")}) AS blank_names, count(*) FILTER (NOT {is_not_blank_sql("street")}) AS blank_streets,
    count(*) FILTER ({strip_sql("name")} NOT IN ('', name)) AS padded_names,
    count(*) FILTER (NOT {is_valid_position_sql("lat", "lon")}) AS bad_positions
FROM listed GROUP BY snapshot_date"""

SNAPSHOT_COUNTS = f"""
WITH {LISTING_CTES}
SELECT d.snapshot_date, d.row_count, d.previous_date, (d.snapshot_date - d.previous_date)::INTEGER AS gap_days,
    d.row_count - p.row_count AS row_change, 100 * row_change / p.row_count AS change_pct,
    row_number() OVER (ORDER BY d.snapshot_date DESC) <= 6 AS recent
FROM dates d LEFT JOIN dates p ON p.snapshot_date = d.previous_date"""

KEY_MEMBERSHIP = f"""
WITH {LISTING_CTES},
counts AS (
    SELECT code, count(*) FILTER (NOT {IS_CURRENT_SNAPSHOT}) AS previous_rows, count(*) FILTER ({IS_CURRENT_SNAPSHOT}) AS current_rows
    FROM listed SEMI JOIN (FROM dates ORDER BY snapshot_date DESC LIMIT 2) USING (snapshot_date)
    WHERE code IS NOT NULL GROUP BY code)
SELECT code,
    CASE WHEN previous_rows = 0 THEN 'added' WHEN current_rows = 0 THEN 'removed' ELSE 'common' END AS membership,
    previous_rows, current_rows
FROM counts"""

KEY_AUDIT = f"""
WITH {LISTING_CTES},
key_sets AS (
    SELECT snapshot_date, previous_date, row_count, count(code) AS valid_rows, list_distinct(list(code)) AS codes,
        list_distinct(list(CASE WHEN code IS NOT NULL THEN {strip_sql("raw_code")} END)) AS texts
    FROM listed JOIN dates USING (snapshot_date) GROUP BY ALL)
SELECT n.snapshot_date, n.previous_date, o.row_count AS previous_rows, n.row_count AS current_rows,
    o.valid_rows AS previous_valid, n.valid_rows AS current_valid,
    len(list_intersect(o.codes, n.codes)) AS common_codes, len(n.codes) - common_codes AS added_codes,
    len(o.codes) - common_codes AS removed_codes, added_codes + removed_codes = 0 AS passed,
    len(n.texts) - len(list_intersect(o.texts, n.texts)) AS text_added,
    len(o.texts) - len(list_intersect(o.texts, n.texts)) AS text_removed
FROM key_sets n JOIN key_sets o ON o.snapshot_date = n.previous_date"""
