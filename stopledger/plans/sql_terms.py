"""SQL expressions and common table expressions (CTEs) shared by the DuckDB queries.

They deliberately use straightforward windows, range joins and subqueries, so that they validate the Spark plans
independently instead of mirroring them.
"""


def strip_sql(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def is_not_blank_sql(text: str) -> str:
    """Return a SQL predicate that checks that the text is neither null nor blank."""
    return f"coalesce({strip_sql(text)} <> '', false)"


def normal(code: str) -> str:
    """Return SQL that normalizes a stop code by zero-padding it to five digits, or yields null if it is invalid."""
    numeric_code = f"TRY_CAST({strip_sql(code)} AS DOUBLE)"
    return rf"""CASE WHEN regexp_full_match({strip_sql(code)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND abs({numeric_code}) < pow(2, 63) THEN printf('%05d', TRY_CAST(trunc({numeric_code}) AS BIGINT)) END"""


def percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL that computes a percentage, defaulting to 0 when the denominator is zero."""
    return f"coalesce(100 * ({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def health_band_sql(rate: str) -> str:
    """Return SQL that maps a success rate to its health band."""
    return f"CASE WHEN {rate} >= 95 THEN 'good' WHEN {rate} >= 80 THEN 'warning' ELSE 'danger' END"


def is_valid_position_sql(lat: str, lon: str) -> str:
    """Return a SQL predicate that checks that the coordinates are within range and not (0, 0)."""
    return f"coalesce(abs({lat}) <= 90 AND abs({lon}) <= 180 AND NOT ({lat} = 0 AND {lon} = 0), false)"


IS_CURRENT_SNAPSHOT = "snapshot_date = (SELECT max(snapshot_date) FROM stop_snapshots)"

PROVENANCE_SQL = """coalesce(bus_description, name) AS corrected_name,
    CASE WHEN bus_description IS NULL THEN 'primary' ELSE 'secondary' END AS name_source"""

CHANGE_COUNTS_SQL = """count(*) FILTER (change_type = 'new') AS new_stops,
    count(*) FILTER (change_type = 'name_changed') AS renamed_stops,
    count(*) FILTER (change_type = 'removed') AS removed_stops"""

LISTING_CTES = f"""
dates AS (
    SELECT snapshot_date, count(*) AS row_count,
        lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM stop_snapshots GROUP BY snapshot_date),
listed AS (SELECT * EXCLUDE (code), code AS raw_code, {normal("code")} AS code FROM stop_snapshots),
stops AS (
    SELECT *, {strip_sql("name")} AS bare_name, {strip_sql("street")} AS bare_street
    FROM listed JOIN dates USING (snapshot_date) WHERE code IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY snapshot_date, code)),
pairs AS (
    SELECT coalesce(n.snapshot_date, o.next_date) AS snapshot_date,
        coalesce(n.previous_date, o.snapshot_date) AS previous_date, coalesce(n.code, o.code) AS code,
        o.code IS NOT NULL AS was_listed, n.code IS NOT NULL AS is_listed, o, n,
        o.code IS NOT NULL AND n.code IS NOT NULL AND o.bare_name IS DISTINCT FROM n.bare_name AS is_renamed
    FROM stops n FULL JOIN (FROM stops WHERE next_date IS NOT NULL) o
        ON o.code = n.code AND o.next_date = n.snapshot_date),
changes AS (
    SELECT snapshot_date, previous_date, code, s.bare_name AS name, s.street, s.lat, s.lon,
        CASE WHEN is_renamed THEN 'name_changed' WHEN is_listed THEN 'new' ELSE 'removed' END AS change_type,
        CASE WHEN previous_date IS NULL THEN 'First run - all new' WHEN is_renamed THEN 'Bus stop name changed'
            WHEN is_listed THEN 'New bus stop code' ELSE 'Removed bus stop code' END AS change_reason,
        CASE WHEN is_renamed THEN o.bare_name END AS old_name, s.raw_code, s.bare_street
    FROM (SELECT *, CASE WHEN is_listed THEN n ELSE o END AS s FROM pairs)
    WHERE is_renamed OR was_listed <> is_listed),
delta AS (
    SELECT code, n.name, n.street, n.lat, n.lon, CASE WHEN was_listed THEN 'changed' ELSE 'new' END AS change_type
    FROM pairs WHERE {IS_CURRENT_SNAPSHOT} AND is_listed AND (NOT was_listed OR o.name IS DISTINCT FROM n.name
        OR o.street IS DISTINCT FROM n.street OR o.lat IS DISTINCT FROM n.lat OR o.lon IS DISTINCT FROM n.lon)),
namesakes AS (
    FROM changes WHERE change_type <> 'name_changed' AND name <> '' AND bare_street <> ''
    QUALIFY count(*) OVER (PARTITION BY snapshot_date, name, bare_street) = 2),
recodings AS (
    SELECT snapshot_date, o.code AS old_code, n.code AS new_code, name, bare_street AS street
    FROM namesakes o JOIN namesakes n USING (snapshot_date, name, bare_street)
    WHERE o.change_type = 'removed' AND n.change_type = 'new')"""

LOOKUP_CTES = f"""
results AS (SELECT DISTINCT * REPLACE ({normal("code")} AS code) FROM lookup_results),
valid_lookups AS (FROM results WHERE success AND code IS NOT NULL AND {is_not_blank_sql("bus_description")}),
latest_lookups AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS valid_lookups FROM valid_lookups
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY looked_up_at DESC NULLS LAST, result_id DESC) = 1),
run_health AS (
    SELECT run_id, count(*) AS attempts, count(*) FILTER (success) AS successes,
        count(*) FILTER (success IS NOT TRUE AND {is_not_blank_sql("error")}) AS errors, max(looked_up_at) AS last_result_at,
        {percent_sql("successes", "attempts")} AS success_rate, {health_band_sql("success_rate")} AS health
    FROM results GROUP BY run_id)"""

LOG_CTES = rf"""
lines AS (
    SELECT run_id, line_no, line, f[1] AS time_text, f[2] AS logger, f[3] AS level,
        {strip_sql("array_to_string(f[4:], ' - ')")} AS message,
        CASE WHEN len(f) >= 4 AND regexp_full_match(f[1], '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d,\d{{3}}')
            THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S,%g') END AS logged_at
    FROM (SELECT DISTINCT *, string_split(line, ' - ') AS f FROM run_logs)),
entries AS (FROM lines WHERE logged_at IS NOT NULL),
activities AS (
    SELECT *, CASE WHEN message LIKE '%completed successfully%' THEN 'completed'
            WHEN message LIKE '%Downloaded%' THEN 'downloaded'
            WHEN message LIKE '%Found%' AND (message LIKE '%new%' OR message LIKE '%modified%') THEN 'changes'
            WHEN message LIKE '%Corrected%' THEN 'corrected'
            WHEN message LIKE '%Saved%' THEN 'saved' ELSE 'other' END AS category,
        CASE WHEN category IN ('completed', 'corrected') THEN 'success' ELSE 'info' END AS type
    FROM entries
    WHERE level = 'INFO' AND regexp_matches(message, 'completed successfully|Downloaded|Found|Corrected|Saved'))"""

FEED_CTES = """
responses AS (
    SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_type(TRY_CAST(body AS JSON), '$.value') = 'ARRAY'
        THEN json_extract(TRY_CAST(body AS JSON), '$.value[*]') END AS records
    FROM api_pages),
good AS (
    FROM responses WHERE records IS NOT NULL AND page_offset >= 0 AND page_offset % 500 = 0
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, download_id, page_offset ORDER BY fetched_at DESC, response_id DESC) = 1),
feed_pages AS (
    FROM good QUALIFY page_offset = 500 * count(*) FILTER (len(records) > 0) OVER (
        PARTITION BY snapshot_date, download_id ORDER BY page_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
downloads AS (
    SELECT snapshot_date, download_id, count(*) AS responses, count(*) - count(r.records) AS bad_responses,
        count(p.records) AS page_count, coalesce(sum(len(p.records)), 0)::BIGINT AS record_count,
        CASE WHEN page_count = 0 THEN 'refused' WHEN record_count = 0 THEN 'empty'
            WHEN min(len(p.records)) = 0 THEN 'complete' ELSE 'truncated' END AS status,
        CASE WHEN status IN ('refused', 'truncated') THEN 500 * page_count END AS missing_offset
    FROM responses r LEFT JOIN feed_pages p USING (snapshot_date, download_id, response_id)
    GROUP BY snapshot_date, download_id),
feed_records AS (
    SELECT snapshot_date, download_id, page_offset, (place - 1)::INTEGER AS position,
        r ->> 'BusStopCode' AS code, r ->> 'Description' AS name, r ->> 'RoadName' AS street,
        TRY_CAST(r ->> 'Latitude' AS DOUBLE) AS lat, TRY_CAST(r ->> 'Longitude' AS DOUBLE) AS lon
    FROM (SELECT *, unnest(records) AS r, generate_subscripts(records, 1) AS place FROM feed_pages)
    JOIN downloads USING (snapshot_date, download_id) WHERE status = 'complete')"""
