"""DuckDB SQL equivalent of the job in ``lookups`` that does not parse HTML pages."""

from stopledger.plans.sql_terms import LISTING_CTES, normal

REQUESTED_STOPS = f"""
WITH {LISTING_CTES}
SELECT row_id, snapshot_date, code, name, street, lat, lon
FROM listed WHERE code IN (SELECT {normal("r.code")} FROM lookup_requests r)"""
