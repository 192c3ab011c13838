"""DuckDB SQL equivalents of the jobs in ``history``."""

from stopledger.plans.sql_terms import LISTING_CTES

MERGE_CURRENT_STOPS = f"""
WITH {LISTING_CTES}
SELECT code, bare_name AS name, street, lat, lon, min(snapshot_date) OVER (PARTITION BY code) AS first_seen,
    snapshot_date AS last_seen, next_date IS NULL AS active, next_date AS removed_on
FROM stops QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY code)"""

STOP_VERSIONS = f"""
WITH {LISTING_CTES},
breaks AS (
    SELECT *, lead(snapshot_date) OVER (PARTITION BY code ORDER BY snapshot_date) AS valid_to
    FROM pairs WHERE was_listed <> is_listed OR is_renamed OR o.bare_street IS DISTINCT FROM n.bare_street)
SELECT code, (row_number() OVER (PARTITION BY code ORDER BY snapshot_date))::INTEGER AS version_no,
    n.bare_name AS name, n.bare_street AS street, snapshot_date AS valid_from, valid_to
FROM breaks WHERE is_listed"""

UNSTABLE_STOPS = f"""
WITH {LISTING_CTES},
appearances AS (
    SELECT code, was_listed, is_renamed,
        EXISTS (FROM stops s WHERE s.code = p.code AND s.snapshot_date < p.snapshot_date) AS was_ever_listed,
        EXISTS (FROM stops s WHERE s.code = p.code AND s.snapshot_date < p.snapshot_date
            AND s.bare_name IS NOT DISTINCT FROM p.n.bare_name) AS had_this_name
    FROM pairs p WHERE is_listed)
SELECT code, count(*) AS dates_present, count(*) FILTER (was_ever_listed AND NOT was_listed) AS comebacks,
    count(*) FILTER (is_renamed) AS renames, count(*) FILTER (is_renamed AND had_this_name) AS reversions
FROM appearances GROUP BY code HAVING comebacks + reversions > 0"""

CODE_LINEAGE = f"""
WITH RECURSIVE {LISTING_CTES},
links AS (SELECT old_code AS a, new_code AS b FROM recodings UNION SELECT new_code, old_code FROM recodings),
reached(code, other) AS (SELECT a, a FROM links UNION SELECT code, b FROM reached JOIN links ON a = other),
members AS (SELECT code, min(other) AS lineage_id, count(DISTINCT other) AS lineage_size FROM reached GROUP BY code),
ends AS (
    SELECT lineage_id, first(new_code ORDER BY snapshot_date DESC, new_code) AS last_code
    FROM recodings JOIN members ON code = new_code GROUP BY lineage_id)
SELECT code, lineage_id, lineage_size, last_code FROM members JOIN ends USING (lineage_id)"""
