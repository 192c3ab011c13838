"""DuckDB SQL equivalents of the jobs in ``ingest`` that do not parse CSV."""

from stopledger.plans.sql_terms import FEED_CTES

FILES = r"""
files AS (
    SELECT file_path, modified_at, regexp_extract(file_path, '[^/]*$') AS file_name,
        CASE WHEN regexp_full_match(file_name, 'stops_\d{8}\.csv') THEN try_strptime(file_name, 'stops_%d%m%Y.csv')
            WHEN regexp_full_match(file_name, 'codes_\d{8}_\d{6}\.csv')
            THEN try_strptime(file_name, 'codes_%Y%m%d_%H%M%S.csv') END AS named_at,
        CASE WHEN named_at IS NULL THEN 'other' WHEN file_name LIKE 'stops%' THEN 'snapshot' ELSE 'key_list' END AS kind
    FROM csv_files)"""

INGEST_API_SNAPSHOTS = f"""
WITH {FEED_CTES}
SELECT * FROM feed_records
WHERE snapshot_date NOT IN (SELECT snapshot_date FROM downloads WHERE status IN ('refused', 'truncated'))"""

DOWNLOAD_AUDIT = f"WITH {FEED_CTES} SELECT * FROM downloads"

DOWNLOAD_DAYS = f"""
WITH {FEED_CTES}
SELECT snapshot_date, count(*) AS downloads, count(missing_offset) AS unfinished_downloads,
    sum(record_count)::BIGINT AS records,
    CASE WHEN bool_and(status = 'refused') THEN 'refused' WHEN bool_and(status = 'empty') THEN 'empty'
        WHEN bool_and(status IN ('empty', 'complete')) THEN 'complete' ELSE 'truncated' END AS status
FROM downloads GROUP BY snapshot_date"""

DOWNLOAD_PROGRESS = f"""
WITH {FEED_CTES},
tries AS (SELECT snapshot_date, download_id, page_offset, count(*) AS attempts FROM responses GROUP BY ALL)
SELECT snapshot_date, download_id, page_offset, response_id, attempts, len(records) AS record_count,
    (sum(len(records)) OVER (PARTITION BY snapshot_date, download_id ORDER BY page_offset))::BIGINT AS running_total
FROM feed_pages JOIN tries USING (snapshot_date, download_id, page_offset)"""

FILE_CATALOG = f"""
WITH {FILES}
SELECT file_path, file_name, kind, named_at, strftime(named_at, '%d/%m/%Y') AS display_date,
    strftime(named_at, '%Y%m%d_%H%M%S') AS run_stamp, epoch(named_at)::BIGINT AS epoch_seconds
FROM files"""

LATEST_SNAPSHOT_FILES = f"""
WITH {FILES},
listings AS (
    SELECT *, left(file_path, greatest(len(file_path) - len(file_name) - 1, 0)) AS folder,
        dense_rank() OVER (PARTITION BY folder ORDER BY named_at DESC) AS age
    FROM files WHERE kind = 'snapshot')
SELECT folder, count(*) AS file_count, max(named_at)::DATE AS newest_date,
    max(file_path) FILTER (age = 1) AS newest_path, max(file_path) FILTER (age = 2) AS previous_path,
    last(file_path ORDER BY modified_at, file_path) AS last_modified_path
FROM listings GROUP BY folder"""
