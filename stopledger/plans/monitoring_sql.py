"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``monitoring``."""

from stopledger.plans.reconcile_sql import RUN_CORRECTIONS
from stopledger.plans.sql_terms import (
    CHANGE_COUNTS_SQL,
    IS_CURRENT_SNAPSHOT,
    LISTING_CTES,
    LOG_CTES,
    LOOKUP_CTES,
    health_band_sql,
    percent_sql,
)

MONITORING_SUMMARY = f"""
WITH {LISTING_CTES}, {LOOKUP_CTES}, {LOG_CTES},
recent AS (FROM results WHERE looked_up_at >= (SELECT max(snapshot_date) FROM dates)),
last_dates AS (FROM dates ORDER BY snapshot_date DESC LIMIT 6),
last_activities AS (
    FROM activities WHERE run_id = (SELECT last(run_id ORDER BY modified_at, run_id) FROM run_logs)
    ORDER BY line_no DESC LIMIT 5),
totals AS (
    SELECT snapshot_date, count(*) AS total_bus_stops,
        count(*) FILTER (code IN (SELECT code FROM valid_lookups SEMI JOIN recent USING (result_id))) AS corrected,
        (SELECT {percent_sql("count(*) FILTER (success)", "count(*)")} FROM recent) AS success_rate
    FROM listed WHERE {IS_CURRENT_SNAPSHOT} GROUP BY snapshot_date)
SELECT strftime(snapshot_date, '%d/%m/%Y') AS last_update, total_bus_stops, corrected AS corrections_count,
    {percent_sql("corrected", "total_bus_stops")} AS correction_pct, success_rate, {health_band_sql("success_rate")} AS health,
    (SELECT list({{'date': strftime(snapshot_date, '%d/%m/%Y'), 'count': row_count}} ORDER BY snapshot_date)
        FROM last_dates) AS changes_over_time,
    (SELECT coalesce(list({{'timestamp': time_text, 'message': message, 'type': type}} ORDER BY line_no), [])
        FROM last_activities) AS recent_activities
FROM totals"""

RUN_STATISTICS = f"""
WITH {LISTING_CTES}, {LOOKUP_CTES}, {RUN_CORRECTIONS},
by_type AS (
    SELECT snapshot_date, {CHANGE_COUNTS_SQL}, count(code) AS total_changes
    FROM dates LEFT JOIN changes USING (snapshot_date) GROUP BY snapshot_date),
by_source AS (
    SELECT snapshot_date, count(DISTINCT corrections.code) AS corrected_stops, count(*) AS total_rows,
        count(bus_description) AS secondary_rows, total_rows - secondary_rows AS primary_rows
    FROM listed LEFT JOIN corrections USING (snapshot_date, code) GROUP BY snapshot_date)
SELECT *, {percent_sql("secondary_rows", "total_rows")} AS correction_pct,
    {percent_sql("corrected_stops", "new_stops + renamed_stops")} AS efficiency_pct,
    {percent_sql("total_changes", "total_rows")} AS processed_pct
FROM by_type JOIN by_source USING (snapshot_date)"""

PARSE_RUN_LOGS = f"WITH {LOG_CTES} SELECT run_id, line_no, logged_at, logger, level, message FROM entries"

RECENT_ACTIVITY = f"""
WITH {LOG_CTES},
last_five AS (FROM activities QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) <= 5)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY line_no))::INTEGER AS position, line_no, logged_at,
    message, category, type
FROM last_five"""

RUN_OUTCOMES = f"""
WITH {LOG_CTES}
SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
    date_diff('millisecond', started_at, ended_at) / 1000 AS duration_seconds, count(logged_at) AS entries,
    count(*) FILTER (level = 'WARNING') AS warnings, count(*) FILTER (level IN ('ERROR', 'CRITICAL')) AS errors,
    CASE WHEN bool_or(level = 'INFO' AND lower(message) LIKE '%completed successfully%') THEN 'completed'
        WHEN last(level ORDER BY line_no) IN ('ERROR', 'CRITICAL') THEN 'failed' ELSE 'interrupted' END AS outcome
FROM (SELECT DISTINCT run_id FROM run_logs) LEFT JOIN entries USING (run_id) GROUP BY run_id"""

STAGE_TIMINGS = rf"""
WITH {LOG_CTES},
timers AS (
    SELECT run_id, logged_at::DATE AS log_date,
        unnest(regexp_extract(message, '(?s)^(.+) completed in (\d+(?:\.\d+)?) seconds$', ['name', 'seconds']))
    FROM entries)
SELECT log_date, split_part(name, ' (', 1) AS stage, count(*) AS timings, count(DISTINCT run_id) AS runs,
    sum(seconds::DOUBLE) AS total_seconds, avg(seconds::DOUBLE) AS mean_seconds, max(seconds::DOUBLE) AS max_seconds
FROM timers WHERE seconds <> '' GROUP BY ALL"""

LOG_ERROR_RECORDS = f"""
WITH {LOG_CTES},
details AS (
    SELECT run_id, e.line_no, count(*) AS detail_lines,
        string_agg(coalesce(t.line, ''), chr(10) ORDER BY t.line_no) AS detail
    FROM (FROM lines WHERE logged_at IS NULL) t ASOF JOIN entries e USING (run_id, line_no)
    GROUP BY run_id, e.line_no)
SELECT run_id, line_no, logged_at, level, message, coalesce(detail_lines, 0) AS detail_lines, detail
FROM entries LEFT JOIN details USING (run_id, line_no) WHERE level IN ('ERROR', 'CRITICAL')"""
