"""DuckDB SQL equivalents of the jobs in ``changes``."""

from stopledger.plans.sql_terms import (
    IS_CURRENT_SNAPSHOT,
    LISTING_CTES,
    is_valid_position_sql,
)

WORKLIST = f"""
worklist AS (
    SELECT code, change_type, row_number() OVER (ORDER BY change_type <> 'new', code) AS position
    FROM changes WHERE {IS_CURRENT_SNAPSHOT} AND change_type <> 'removed')"""

SNAPSHOT_DIFF = f"""
WITH {LISTING_CTES}
SELECT code, name, street, lat, lon, change_type, change_reason, old_name FROM changes WHERE {IS_CURRENT_SNAPSHOT}"""

CHANGE_HISTORY = (
    f"WITH {LISTING_CTES} SELECT * EXCLUDE (raw_code, bare_street) FROM changes"
)

MULTI_COLUMN_DIFF = f"WITH {LISTING_CTES} SELECT * FROM delta"

STORE_STOPS = f"WITH {LISTING_CTES} SELECT snapshot_date, code, row_id, name, street, lat, lon FROM stops"

# The bucketed store only changes how snapshots are joined, so the results are identical.
BUCKETED_SNAPSHOT_DIFF = SNAPSHOT_DIFF
BUCKETED_MULTI_COLUMN_DIFF = MULTI_COLUMN_DIFF
BUCKETED_CHANGE_HISTORY = CHANGE_HISTORY

CHANGED_ATTRIBUTE = f"""
WITH {LISTING_CTES}
SELECT code, o.bare_name AS old_value, n.bare_name AS new_value FROM pairs WHERE {IS_CURRENT_SNAPSHOT} AND is_renamed"""

DIFF_AGAINST_BASELINE = f"""
WITH {LISTING_CTES},
expected AS (
    SELECT d.snapshot_date, s.code, s.bare_name
    FROM stops s JOIN dates d ON s.previous_date IS NULL AND d.snapshot_date > s.snapshot_date)
SELECT snapshot_date, (SELECT min(snapshot_date) FROM dates) AS baseline_date, code,
    CASE WHEN o.code IS NULL THEN 'new' WHEN n.code IS NULL THEN 'removed' ELSE 'name_changed' END AS change_type,
    CASE WHEN n.code IS NULL THEN o.bare_name ELSE n.bare_name END AS name,
    CASE WHEN n.code IS NOT NULL THEN o.bare_name END AS old_name
FROM expected o FULL JOIN (FROM stops WHERE previous_date IS NOT NULL) n USING (snapshot_date, code)
WHERE o.code IS NULL OR n.code IS NULL OR o.bare_name IS DISTINCT FROM n.bare_name"""

FIELD_CHANGES_WITH_TOLERANCE = f"""
WITH {LISTING_CTES}
SELECT snapshot_date, code,
    o.name IS DISTINCT FROM n.name AS name_changed, o.street IS DISTINCT FROM n.street AS street_changed,
    if(isfinite(o.lat) AND isfinite(n.lat), abs(o.lat - n.lat) > 1e-9, o.lat IS DISTINCT FROM n.lat) AS lat_changed,
    if(isfinite(o.lon) AND isfinite(n.lon), abs(o.lon - n.lon) > 1e-9, o.lon IS DISTINCT FROM n.lon) AS lon_changed
FROM pairs WHERE was_listed AND is_listed AND (name_changed OR street_changed OR lat_changed OR lon_changed)"""

MOVED_STOPS = f"""
WITH {LISTING_CTES}
SELECT snapshot_date, code, o.lat AS old_lat, o.lon AS old_lon, n.lat, n.lon,
    CASE WHEN {is_valid_position_sql("o.lat", "o.lon")} AND {is_valid_position_sql("n.lat", "n.lon")} THEN 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(n.lat - o.lat) / 2), 2)
        + cos(radians(o.lat)) * cos(radians(n.lat)) * pow(sin(radians(n.lon - o.lon) / 2), 2)))) END AS distance_m
FROM pairs WHERE distance_m >= 25"""

RECODED_STOPS = f"WITH {LISTING_CTES} SELECT * FROM recodings"

LOOKUP_WORKLIST = f"WITH {LISTING_CTES}, {WORKLIST} SELECT *, (position + 19) // 20 AS batch_no FROM worklist"

LIMITED_WORKLIST = f"""
WITH {LISTING_CTES}, {WORKLIST}
SELECT code, change_type, position::INTEGER AS position,
    (SELECT count(*) FROM worklist WHERE position > 100) AS left_out
FROM worklist WHERE position <= 100"""
