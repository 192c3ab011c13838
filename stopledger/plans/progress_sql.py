"""DuckDB SQL reference queries for the jobs in ``progress``."""

from stopledger.plans.sql_terms import LOOKUP_CTES, normal, percent_sql

REQUESTS = f"""requests AS (SELECT DISTINCT request_id, run_id, {normal("code")} AS code FROM lookup_requests)"""

CHECKPOINTS = rf"""
checkpoints AS (
    SELECT DISTINCT * REPLACE ({normal("code")} AS code),
        regexp_extract(file_name, '(\d+)\.csv', 1)::INTEGER AS checkpoint_no
    FROM checkpoint_rows WHERE regexp_full_match(file_name, 'progress_\d{{8}}_\d{{6}}_\d{{1,9}}\.csv')),
last_checkpoints AS (
    FROM checkpoints QUALIFY rank() OVER (PARTITION BY run_id ORDER BY checkpoint_no DESC, file_name DESC) = 1)"""

PENDING_KEYS = f"""
WITH {LOOKUP_CTES}, {REQUESTS}, {CHECKPOINTS}
SELECT run_id, code, min(request_id) AS first_request_id
FROM requests ANTI JOIN results USING (run_id, code) ANTI JOIN checkpoints USING (run_id, code)
WHERE code IS NOT NULL GROUP BY run_id, code"""

LATEST_CHECKPOINT = f"""
WITH {CHECKPOINTS}
SELECT run_id, line_no, checkpoint_no, code, road_name, bus_description, bus_services, mrt_lrt_station, success,
    looked_up_at, error
FROM last_checkpoints"""

PROGRESS_SUMMARY = f"""
WITH {LOOKUP_CTES}, {REQUESTS},
counts AS (
    SELECT run_id, count(DISTINCT requests.code) AS total, count(DISTINCT results.code) AS completed,
        coalesce((2000 * completed + total) // nullif(2 * total, 0), 0) AS tenths
    FROM requests LEFT JOIN results USING (run_id, code) GROUP BY run_id)
SELECT run_id, total, completed, total - completed AS remaining, {percent_sql("completed", "total")} AS progress_pct,
    printf('%d/%d (%d.%d%%)', completed, total, tenths // 10, tenths % 10) AS progress
FROM counts"""

RUNNING_PROGRESS = f"""
WITH {LOOKUP_CTES}, {REQUESTS},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY result_id) + 19) // 20 AS batch_no FROM results),
batches AS (
    SELECT run_id, batch_no, count(*) AS batch_rows, (sum(count(*)) OVER so_far)::BIGINT AS completed,
        (sum(count(*) FILTER (success)) OVER so_far)::BIGINT AS successes,
        (SELECT count(*) FROM requests WHERE requests.run_id = numbered.run_id) AS requested
    FROM numbered GROUP BY run_id, batch_no WINDOW so_far AS (PARTITION BY run_id ORDER BY batch_no))
SELECT *, {percent_sql("completed", "requested")} AS progress_pct FROM batches"""

CHECKPOINT_AUDIT = f"""
WITH {CHECKPOINTS},
states AS (
    SELECT run_id, TRY_CAST(body AS JSON) AS state,
        coalesce([{normal("item")} FOR item IN state ->> '$.completed[*]'], []) AS completed,
        coalesce([{normal("item")} FOR item IN state ->> '$.remaining[*]'], []) AS remaining,
        coalesce((SELECT list(code) FROM last_checkpoints c WHERE c.run_id = p.run_id), []) AS saved
    FROM progress_files p)
SELECT run_id, coalesce(json_type(state) = 'OBJECT', false) AS readable,
    len(list_distinct(completed)) AS completed_codes, len(list_distinct(remaining)) AS remaining_codes,
    len(list_distinct(saved)) AS saved_codes, completed_codes - len(list_intersect(completed, saved)) AS lost_codes,
    len(list_intersect(remaining, saved)) AS redo_codes, readable AND lost_codes + redo_codes = 0 AS consistent
FROM states"""
