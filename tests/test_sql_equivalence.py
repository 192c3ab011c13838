"""Check that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from stopledger.jobs import TABLE_JOBS
from stopledger.plans import (
    changes_sql,
    corrections_sql,
    exports_sql,
    history_sql,
    ingest_sql,
    lookups_sql,
    monitoring_sql,
    progress_sql,
    quality_sql,
    reconcile_sql,
    reports_sql,
    results_sql,
)
from stopledger.streaming import final_results_sql
from tests.support import assert_matches_sql

SQL_MODULES = (
    changes_sql,
    corrections_sql,
    exports_sql,
    final_results_sql,
    history_sql,
    ingest_sql,
    lookups_sql,
    monitoring_sql,
    progress_sql,
    quality_sql,
    reconcile_sql,
    reports_sql,
    results_sql,
)
STATEMENTS = {
    name.lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.lower() in TABLE_JOBS
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(result_of, data_dir, name):
    assert_matches_sql(result_of(name), data_dir, STATEMENTS[name])
