"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stopledger.plans import (
    changes,
    corrections,
    exports,
    history,
    ingest,
    live,
    lookups,
    migration,
    monitoring,
    pages,
    prediction,
    progress,
    quality,
    reconcile,
    reports,
    results,
    run_folders,
    schedule,
)
from stopledger.streaming import listings as listing_streams
from stopledger.streaming import lookups as lookup_streams
from stopledger.streaming import monitoring as monitoring_streams

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in these modules whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


# Loading jobs populate the raw tables; table jobs read them.
LOADING_JOBS = discover_jobs(live, migration)
TABLE_JOBS = discover_jobs(
    schedule,
    reconcile,
    exports,
    ingest,
    changes,
    reports,
    history,
    quality,
    corrections,
    prediction,
    pages,
    lookups,
    results,
    progress,
    run_folders,
    monitoring,
    listing_streams,
    lookup_streams,
    monitoring_streams,
)
