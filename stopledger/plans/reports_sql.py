"""DuckDB SQL reference queries for the jobs in ``reports``."""

from stopledger.plans.sql_terms import CHANGE_COUNTS_SQL, LISTING_CTES

REPORT_ALL_CHANGES = f"""
WITH {LISTING_CTES}
SELECT upper(replace(change_type, '_', ' ')) AS change_type, code, name, street, lat, lon,
    strftime(snapshot_date, '%d/%m/%Y') AS date_processed, 'primary' AS source, change_reason, old_name
FROM changes"""

REPORT_NEW_STOPS = f"""
WITH {LISTING_CTES}
SELECT 'NEW' AS change_type, strftime(snapshot_date, '%d/%m/%Y') AS date_added, code, name, street, lat, lon
FROM changes WHERE changes.change_type = 'new'"""

REPORT_RENAMED_STOPS = f"""
WITH {LISTING_CTES}
SELECT 'NAME_CHANGED' AS change_type, strftime(snapshot_date, '%d/%m/%Y') AS date_changed, code,
    name AS new_name, old_name AS previous_name, street
FROM changes WHERE changes.change_type = 'name_changed'"""

CHANGE_DIGEST = f"""
WITH {LISTING_CTES},
counts AS (
    SELECT snapshot_date, upper(replace(change_type, '_', ' ')) AS change_type, count(*) AS changes
    FROM changes GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY snapshot_date ORDER BY changes DESC, change_type))::INTEGER AS position
FROM counts
UNION ALL
SELECT snapshot_date, 'TOTAL', count(code), 0 FROM dates LEFT JOIN changes USING (snapshot_date) GROUP BY ALL"""

CHANGE_BREAKDOWN = f"""
WITH {LISTING_CTES}
SELECT snapshot_date, {CHANGE_COUNTS_SQL}, count(code) AS total_changes, new_stops + renamed_stops AS to_look_up
FROM dates LEFT JOIN changes USING (snapshot_date) GROUP BY snapshot_date"""

DIFF_SUMMARY = f"""
WITH {LISTING_CTES}
SELECT snapshot_date, previous_date,
    count(*) FILTER (was_listed) AS previous_stops, count(*) FILTER (is_listed) AS current_stops,
    current_stops - previous_stops AS net_change,
    if(net_change < 0, '-', '+') || format('{{:,}}', abs(net_change)) AS net_change_text,
    count(*) FILTER (NOT was_listed) AS added, count(*) FILTER (NOT is_listed) AS removed,
    count(*) FILTER (was_listed AND is_listed) AS common, count(*) FILTER (is_renamed) AS renamed,
    common - renamed AS same_name, added + removed + renamed AS total_changes
FROM dates LEFT JOIN pairs USING (snapshot_date, previous_date)
WHERE previous_date IS NOT NULL GROUP BY snapshot_date, previous_date"""

CHANGE_SAMPLES = f"""
WITH {LISTING_CTES}
SELECT snapshot_date, change_type,
    (row_number() OVER (PARTITION BY snapshot_date, change_type ORDER BY code))::INTEGER AS position, code,
    CASE WHEN change_type = 'name_changed' THEN concat(code, ': ''', old_name, ''' -> ''', name, '''')
        ELSE concat(code, '(', raw_code, ')') END AS example,
    greatest(count(*) OVER (PARTITION BY snapshot_date, change_type) - 3, 0) AS more
FROM changes QUALIFY position <= 3"""

STREET_CHANGE_HOTSPOTS = f"""
WITH {LISTING_CTES}
SELECT snapshot_date,
    (row_number() OVER (PARTITION BY snapshot_date ORDER BY count(*) DESC, bare_street))::INTEGER AS position,
    bare_street AS street, {CHANGE_COUNTS_SQL}, count(*) AS changes
FROM changes WHERE previous_date IS NOT NULL AND bare_street <> ''
GROUP BY snapshot_date, bare_street QUALIFY position <= 10"""
