"""DuckDB SQL equivalents of the jobs in ``corrections`` that do not parse HTML pages."""

from stopledger.plans.sql_terms import (
    IS_CURRENT_SNAPSHOT,
    LISTING_CTES,
    LOOKUP_CTES,
    PROVENANCE_SQL,
    is_not_blank_sql,
    percent_sql,
    strip_sql,
)

CORRECTED = f"""
corrected AS (
    SELECT row_id, code, name, street, lat, lon, {PROVENANCE_SQL}
    FROM listed LEFT JOIN latest_lookups USING (code) WHERE {IS_CURRENT_SNAPSHOT})"""

APPLY_CORRECTIONS = (
    f"WITH {LISTING_CTES}, {LOOKUP_CTES}, {CORRECTED} SELECT * FROM corrected"
)

LATEST_VALID_CORRECTIONS = f"""
WITH {LOOKUP_CTES}
SELECT code, bus_description AS corrected_name, result_id, run_id, looked_up_at, valid_lookups FROM latest_lookups"""

CORRECTED_DELTA = f"""
WITH {LISTING_CTES}, {LOOKUP_CTES}
SELECT code, name, {PROVENANCE_SQL}, street, lat, lon FROM delta LEFT JOIN latest_lookups USING (code)"""

PATCH_FROM_DELTA = f"""
WITH {LISTING_CTES}, {LOOKUP_CTES},
patches AS (SELECT code, {PROVENANCE_SQL} FROM delta LEFT JOIN latest_lookups USING (code))
SELECT row_id, code, name, street, lat, lon, if(patches.code IS NULL, name, corrected_name) AS corrected_name,
    coalesce(name_source, 'primary') AS name_source
FROM listed LEFT JOIN patches USING (code) WHERE {IS_CURRENT_SNAPSHOT}"""

CARRY_FORWARD_CORRECTIONS = f"""
WITH {LISTING_CTES}, {LOOKUP_CTES},
spells AS (
    SELECT s.*, c.snapshot_date AS since
    FROM stops s ASOF JOIN changes c ON c.code = s.code AND s.snapshot_date >= c.snapshot_date)
SELECT snapshot_date, s.code, name, {PROVENANCE_SQL}, coalesce(looked_up_at < snapshot_date, false) AS carried
FROM spells s LEFT JOIN valid_lookups v
    ON v.code = s.code AND looked_up_at >= since AND looked_up_at < coalesce(next_date, 'infinity')
QUALIFY row_number() OVER (PARTITION BY snapshot_date, s.code ORDER BY looked_up_at DESC, result_id DESC) = 1"""

SOURCE_DISTRIBUTION = f"""
WITH {LISTING_CTES}, {LOOKUP_CTES}, {CORRECTED}
SELECT name_source, count(*) AS row_count, count(*) FILTER (corrected_name IS DISTINCT FROM name) AS changed_names,
    {percent_sql("count(*)", "(SELECT count(*) FROM corrected)")} AS share_pct
FROM corrected GROUP BY name_source"""

SAMPLE_CORRECTIONS = f"""
WITH {LISTING_CTES}, {LOOKUP_CTES}, {CORRECTED}
SELECT row_id, code, concat(code, ': ''', name, ''' -> ''', corrected_name, '''') AS example
FROM corrected WHERE name_source = 'secondary' ORDER BY row_id LIMIT 3"""

SOURCE_DISAGREEMENTS = f"""
WITH {LISTING_CTES}, {LOOKUP_CTES},
paired AS (
    SELECT code, bare_name AS name, {strip_sql("bus_description")} AS bus_description, bare_street AS street,
        {strip_sql("road_name")} AS road_name
    FROM stops JOIN latest_lookups USING (code) WHERE {IS_CURRENT_SNAPSHOT})
SELECT *, name IS DISTINCT FROM bus_description AS name_differs,
    {is_not_blank_sql("road_name")} AND road_name IS DISTINCT FROM street AS road_differs
FROM paired WHERE name_differs OR road_differs"""

CHANGE_VERIFICATION_DELAY = f"""
WITH {LISTING_CTES}, {LOOKUP_CTES}
SELECT snapshot_date, c.code, change_type, min(looked_up_at) AS verified_at,
    date_diff('microsecond', snapshot_date::TIMESTAMP, verified_at) / 3600e6 AS delay_hours
FROM changes c LEFT JOIN valid_lookups v ON v.code = c.code AND looked_up_at >= snapshot_date
WHERE change_type <> 'removed' GROUP BY snapshot_date, c.code, change_type"""

LOOKUPS_AS_OF_SNAPSHOT = f"""
WITH {LISTING_CTES}, {LOOKUP_CTES},
dated AS (
    SELECT *, (SELECT max(snapshot_date) FROM dates WHERE snapshot_date <= looked_up_at) AS snapshot_date FROM results)
SELECT result_id, code, snapshot_date, row_id IS NOT NULL AS listed, bare_name AS primary_name,
    CASE WHEN row_id IS NOT NULL AND result_id IN (SELECT result_id FROM valid_lookups)
        THEN {strip_sql("bus_description")} IS NOT DISTINCT FROM bare_name END AS same_name
FROM dated LEFT JOIN stops USING (snapshot_date, code)"""

MINE_ABBREVIATIONS = rf"""
WITH {LISTING_CTES}, {LOOKUP_CTES},
names AS (
    SELECT regexp_extract_all(name, '[^\t-\r\x85\pZ]+') AS ours,
        regexp_extract_all(bus_description, '[^\t-\r\x85\pZ]+') AS theirs
    FROM stops JOIN latest_lookups USING (code) WHERE {IS_CURRENT_SNAPSHOT}),
matches AS (
    SELECT unnest(ours) AS primary_word, unnest(theirs) AS secondary_word FROM names WHERE len(ours) = len(theirs))
SELECT primary_word, secondary_word, count(*) AS occurrences,
    count(*) / sum(count(*)) OVER (PARTITION BY primary_word) AS share
FROM matches GROUP BY primary_word, secondary_word QUALIFY primary_word <> secondary_word AND occurrences >= 2"""
