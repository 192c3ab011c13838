"""DuckDB SQL reference queries for the jobs in ``reconcile`` that do not read pages."""

from stopledger.plans.sql_terms import (
    IS_CURRENT_SNAPSHOT,
    LISTING_CTES,
    LOOKUP_CTES,
    PROVENANCE_SQL,
)

RUN_CORRECTIONS = """
corrections AS (
    SELECT snapshot_date, code, bus_description
    FROM changes JOIN dates USING (snapshot_date) JOIN valid_lookups USING (code)
    WHERE change_type <> 'removed' AND looked_up_at >= snapshot_date AND (looked_up_at < next_date OR next_date IS NULL)
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, code ORDER BY looked_up_at DESC, result_id DESC) = 1)"""

PUBLISH_VERSIONS = f"""
WITH {LISTING_CTES}, {LOOKUP_CTES}, {RUN_CORRECTIONS}
SELECT row_id, snapshot_date, code, name, street, lat, lon, {PROVENANCE_SQL}, {IS_CURRENT_SNAPSHOT} AS is_latest
FROM listed LEFT JOIN corrections USING (snapshot_date, code)"""
