"""DuckDB SQL for the expected final output of the streaming jobs that do not read website pages."""

from stopledger.plans.sql_terms import (
    FEED_CTES,
    IS_CURRENT_SNAPSHOT,
    LISTING_CTES,
    LOG_CTES,
    LOOKUP_CTES,
    PROVENANCE_SQL,
)

STREAM_SNAPSHOT_CHANGES = f"WITH {LISTING_CTES} SELECT * EXCLUDE (change_reason, raw_code, bare_street) FROM changes"

STREAM_API_DOWNLOADS = f"WITH {FEED_CTES} SELECT * FROM feed_records"

STREAM_CORRECTED_STOPS = f"""
WITH {LISTING_CTES}, {LOOKUP_CTES}
SELECT code, name, street, lat, lon, {PROVENANCE_SQL}, result_id
FROM stops LEFT JOIN latest_lookups USING (code) WHERE {IS_CURRENT_SNAPSHOT}"""

STREAM_RUN_HEALTH = f"WITH {LOOKUP_CTES} SELECT * FROM run_health"

STREAM_LOG_ACTIVITY = f"WITH {LOG_CTES} SELECT run_id, line_no, logged_at, message, category, type FROM activities"
