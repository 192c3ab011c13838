"""DuckDB SQL equivalents of the jobs in ``results``, except for ``service_networks``."""

from stopledger.plans.sql_terms import (
    LOOKUP_CTES,
    is_not_blank_sql,
    percent_sql,
    strip_sql,
)

LABELS = "'Road Name', 'Bus Stop Description', 'Bus Services', 'MRT/LRT Station'"

SERVICES = f"""
successes AS (SELECT *, string_split(bus_services, ',') AS items FROM results WHERE success AND code IS NOT NULL),
services AS (
    SELECT result_id, {strip_sql("item")} AS service, min(place) AS place
    FROM (SELECT result_id, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM successes)
    WHERE service <> '' GROUP BY ALL)"""

ANALYZE_LOOKUP_RESULTS = f"""
WITH {LOOKUP_CTES}
SELECT run_id, count(*) AS total_records,
    count(*) FILTER (success) AS success_count, {percent_sql("success_count", "total_records")} AS success_pct,
    count(nullif(road_name, '')) AS road_count, {percent_sql("road_count", "total_records")} AS road_pct,
    count(nullif(bus_description, '')) AS description_count,
    {percent_sql("description_count", "total_records")} AS description_pct
FROM results GROUP BY run_id"""

RUN_HEALTH = f"WITH {LOOKUP_CTES} SELECT run_id, attempts, successes, success_rate, health FROM run_health"

SPLIT_LOOKUP_OUTCOMES = f"""
WITH {LOOKUP_CTES}
SELECT result_id, run_id, code,
    CASE WHEN success THEN 'success' WHEN {is_not_blank_sql("error")} THEN 'error' ELSE 'not_found' END AS outcome,
    CASE WHEN outcome = 'error' THEN {strip_sql("split_part(error, ':', 1)")} END AS error_kind
FROM results"""

SCRUB_LOOKUP_RESULTS = f"""
WITH {LOOKUP_CTES},
bare AS (SELECT result_id, code, {strip_sql("road_name")} AS road, {strip_sql("bus_description")} AS stop FROM results)
SELECT result_id, code, CASE WHEN road NOT IN ('', {LABELS}) THEN road END AS road_name,
    CASE WHEN stop NOT IN ('', {LABELS}) THEN stop END AS bus_description,
    coalesce(road IN ({LABELS}) OR stop IN ({LABELS}), false) AS label_leaked,
    road_name IS NOT NULL OR bus_description IS NOT NULL AS success
FROM bare"""

SAMPLE_LOOKUP_RESULTS = f"""
WITH {LOOKUP_CTES},
candidates AS (
    SELECT 'success' AS sample_kind, * FROM results WHERE success
    UNION ALL SELECT 'error', * FROM results WHERE error <> '')
SELECT run_id, sample_kind,
    (row_number() OVER (PARTITION BY run_id, sample_kind ORDER BY result_id))::INTEGER AS position,
    result_id, code, road_name, bus_description, error
FROM candidates QUALIFY position <= 5"""

STOP_SERVICES = f"""
WITH {LOOKUP_CTES}, {SERVICES},
latest AS (
    FROM successes
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY looked_up_at DESC NULLS LAST, result_id DESC) = 1)
SELECT code, service, (row_number() OVER (PARTITION BY code ORDER BY place))::INTEGER AS position
FROM latest JOIN services USING (result_id)"""

SERVICE_CHANGES = f"""
WITH {LOOKUP_CTES}, {SERVICES},
steps AS (
    SELECT result_id, code,
        lag(result_id) OVER (PARTITION BY code ORDER BY looked_up_at NULLS FIRST, result_id) AS previous_result_id
    FROM successes SEMI JOIN services USING (result_id) QUALIFY previous_result_id IS NOT NULL),
sides AS (SELECT *, unnest([result_id, previous_result_id]) AS side FROM steps)
SELECT sides.result_id, service, code, previous_result_id,
    if(min(side) = sides.result_id, 'added', 'dropped') AS change_type
FROM sides JOIN services ON services.result_id = side
GROUP BY sides.result_id, service, code, previous_result_id HAVING count(*) = 1"""
