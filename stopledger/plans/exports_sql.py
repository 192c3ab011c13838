"""DuckDB SQL equivalents of the jobs in ``exports``."""

from stopledger.plans.corrections_sql import CORRECTED
from stopledger.plans.sql_terms import LISTING_CTES, LOOKUP_CTES

EXPORT_REGISTER_FILE = f"""
WITH {LISTING_CTES}, {LOOKUP_CTES}, {CORRECTED}
SELECT row_number() OVER (ORDER BY row_id) AS record_no, code, nullif(name, '') AS name, nullif(street, '') AS street,
    if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon,
    nullif(corrected_name, '') AS corrected_name, name_source
FROM corrected"""

EXPORT_RUN_LOGS = r"""
WITH files AS (
    SELECT run_id, string_agg(concat(line, chr(10)), '' ORDER BY line_no) AS content
    FROM (SELECT DISTINCT run_id, line_no, line FROM run_logs) GROUP BY run_id),
split AS (SELECT run_id, regexp_extract_all(content, '([^\r\n]*)(?:\r\n|\r|\n)', 1) AS lines FROM files)
SELECT run_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM split"""
