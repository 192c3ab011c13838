"""Look up keys on the website in waves (one batch per worker), committing each wave as it finishes.

Requests are side effects, which lazy evaluation would repeat for every action. Each wave is therefore written
before anything reads it, and a run restarted in the same folder requests only the missing keys. An interrupted
run also saves its state and a checkpoint, so it can be resumed elsewhere.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from itertools import count, islice
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stopledger.folders import Folder
from stopledger.functions.codes import CODE_WIDTH
from stopledger.operators.extraction import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    extract_records,
)
from stopledger.operators.skew import salted_join
from stopledger.sinks.drafts import StagingArea
from stopledger.sinks.partitioned import SUCCESS_MARKER, PartitionedTable
from stopledger.sinks.run_states import SUSPENDED, save_states
from stopledger.sources.tables import SCHEMAS, get_table_path
from stopledger.stopping import deferring_stops
from stopledger.workspace import stage, stage_with_count

log = logging.getLogger(__name__)

DEFAULT_WORKERS = 5
DEFAULT_BATCH_SIZE = 20

RESPONSE_SCHEMA = f"{SCHEMAS['stop_pages']}, processing_time double"
RESULT_SCHEMA = (
    f"code string, {RECORD_SCHEMA}, looked_up_at timestamp_ntz, processing_time double"
)


@dataclass(frozen=True)
class LookupSettings:
    """Lookup options: ``workers`` requests run concurrently, and results are saved every ``batch_size`` keys per worker.

    ``keep_pages`` saves the fetched pages alongside the results. ``last_fallbacks`` fills in fields that regular
    parsing misses on irregular pages. Codes are normalized to ``code_width``. ``run_lookups`` sets ``stop_flag`` to
    the path of a marker file whose presence tells tasks to stop sending requests.
    """

    workers: int = DEFAULT_WORKERS
    batch_size: int = DEFAULT_BATCH_SIZE
    keep_pages: bool = False
    last_fallbacks: bool = False
    code_width: int = CODE_WIDTH
    stop_flag: str | None = field(default=None, compare=False)

    def __post_init__(self) -> None:
        if self.workers < 1 or self.batch_size < 1:
            raise ValueError("workers and batch_size must be at least 1.")

    @property
    def keys_per_wave(self) -> int:
        """The number of keys in a wave: one batch per worker."""
        return self.workers * self.batch_size


class WaveResults(NamedTuple):
    """The results of ``wave_count`` waves computed by a single job. The ``wave`` column is 0-based."""

    results: DataFrame
    wave_count: int


class LookupSource(Protocol):
    """A source of lookup responses for stop codes: the live website or its stored pages."""

    def waves(
        self, keys: DataFrame, key_count: int, settings: LookupSettings
    ) -> Iterator[DataFrame | WaveResults]:
        """Yield one row per ``code`` in the output format of ``parse_responses``, in chunks that are saved sequentially.

        A row with a null ``page_id`` is a miss. Keys that a wave didn't process in time are requested again.
        """


@contextmanager
def resumable_run(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the subfolder of the interrupted run if there is one, otherwise that of a new run with no saved results.

    The run is marked complete when the block exits without an error. Its saved results are then never reused.
    """
    runs = Folder(spark, folder)
    run_name = next(
        f"run-{run_no}"
        for run_no in count(1)
        if not runs.has(f"run-{run_no}/{SUCCESS_MARKER}")
    )
    yield f"{folder}/{run_name}"
    if runs.has(run_name):
        runs.put(f"{run_name}/{SUCCESS_MARKER}")


def saved_results(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of lookup results saved in a folder, partitioned by ``wave``."""
    return PartitionedTable(
        spark, f"{folder}/results", f"{RESULT_SCHEMA}, wave int", "wave"
    )


def kept_pages(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the pages saved by a folder's lookups. They form its ``stop_pages`` table, which the page jobs can read."""
    return PartitionedTable(
        spark,
        get_table_path(folder, "stop_pages"),
        f"{SCHEMAS['stop_pages']}, wave int",
        "wave",
    )


def parse_responses(responses: DataFrame, settings: LookupSettings) -> DataFrame:
    """Parse ``RESPONSE_SCHEMA`` rows into results with their ``page_id``. ``html`` is kept only with ``keep_pages``."""
    if settings.keep_pages:
        responses = responses.withColumn("page", F.col("html"))
    results = extract_records(responses, settings.last_fallbacks)
    return results.withColumnsRenamed({"page": "html", "fetched_at": "looked_up_at"})


def run_lookups(
    keys: DataFrame,
    source: LookupSource,
    folder: str,
    settings: LookupSettings,
    key_count: int | None = None,
) -> DataFrame:
    """Return one result per key, including misses and failures. ``keys`` must hold distinct normalized codes.

    ``progress.json`` in ``folder`` is updated after each wave. If there are no keys, nothing is requested or written.
    ``keys`` is read several times, so it should be materialized. Passing ``key_count`` avoids a count job.

    On SIGINT or SIGTERM the run stops between keys, saves its partial results and raises ``Stopped``. After that, or
    any error, ``suspended/`` in the folder holds the run's state and checkpoint until the run completes.
    """
    spark, keys = keys.sparkSession, keys.select("code")
    results_table = saved_results(spark, folder)
    previous_waves = results_table.finished()
    total = keys.count() if key_count is None else key_count

    def stage_pending_keys() -> tuple[DataFrame, int]:
        return stage_with_count(keys.join(results_table.read(), "code", "left_anti"))

    pending, remaining = stage_pending_keys() if previous_waves else (keys, total)
    wave_numbers = count(max(previous_waves, default=0) + 1)
    with _save_state_on_interrupt(keys, folder), deferring_stops(spark) as shutdown:
        while requested := remaining:
            for chunk in source.waves(
                pending, requested, replace(settings, stop_flag=shutdown.flag)
            ):
                with closing(
                    _save_waves(chunk, folder, wave_numbers, settings)
                ) as wave_sizes:
                    for wave_size in wave_sizes:
                        remaining -= wave_size
                        _write_progress(Folder(spark, folder), total - remaining, total)
                shutdown.heed()
            if remaining == requested:
                raise RuntimeError(
                    f"The site gave no answer for any of {requested} keys."
                )
            if remaining:
                pending, remaining = stage_pending_keys()

    results = results_table.read().drop("wave")
    return results.join(keys, "code", "left_semi") if previous_waves else results


def enrich_with_lookups(
    df: DataFrame, source: LookupSource, folder: str, settings: LookupSettings
) -> DataFrame:
    """Join each row to the lookup record of its normalized ``code``. Each distinct code is requested only once."""
    df = stage(df)
    keys, key_count = stage_with_count(df.select("code").distinct())
    results = run_lookups(keys, source, folder, settings, key_count).select(
        "code", *RECORD_COLUMNS
    )
    return salted_join(df, results, ["code"], "inner").select(
        *df.columns, *RECORD_COLUMNS
    )


@contextmanager
def _save_state_on_interrupt(keys: DataFrame, folder: str) -> Iterator[None]:
    """Save the run's state if the block raises, and remove any saved state if it succeeds.

    The saved waves are enough to resume the same job, so a failure to write the state must not mask the original error.
    """
    try:
        yield
    except BaseException:
        try:
            log.warning("The run's state is saved in %s", _save_state(keys, folder))
        except Exception:
            log.exception("The run's state could not be saved")
        raise
    StagingArea(keys.sparkSession, folder).retire(SUSPENDED)


def _save_state(keys: DataFrame, folder: str) -> str:
    """Save the run's state with completed codes in wave order, using the current timestamp as the run ID."""
    worklist = keys.join(
        saved_results(keys.sparkSession, folder).read(), "code", "left"
    )
    now = datetime.now(UTC)
    state_columns = {
        "run_id": F.lit(int(f"{now:%Y%m%d%H%M%S}")),
        "is_completed": F.col("wave").isNotNull(),
    }
    return save_states(
        stage(worklist.withColumns(state_columns).withColumnRenamed("wave", "order")),
        folder,
        now,
    )


def _save_waves(
    chunk: DataFrame | WaveResults,
    folder: str,
    wave_numbers: Iterator[int],
    settings: LookupSettings,
) -> Iterator[int]:
    """Write the results once, and optionally their pages. Then commit each wave and yield its key count."""
    results, wave_count = (
        chunk
        if isinstance(chunk, WaveResults)
        else (chunk.withColumn("wave", F.lit(0)), 1)
    )
    spark = results.sparkSession
    waves = list(islice(wave_numbers, wave_count))
    observation = Observation()
    results = results.withColumn("wave", F.col("wave") + waves[0])
    outputs = []
    if settings.keep_pages:
        results = stage(results)
        pages = results.dropna(subset="page_id").withColumnRenamed(
            "looked_up_at", "fetched_at"
        )
        outputs.append((kept_pages(spark, folder), pages))
    count_exprs = (F.count_if(F.col("wave") == wave).alias(str(wave)) for wave in waves)
    outputs.append(
        (saved_results(spark, folder), results.observe(observation, *count_exprs))
    )

    with ExitStack() as stack:
        commit_fns = [
            stack.enter_context(table.replacing_in_turn(df, waves))
            for table, df in outputs
        ]
        counts_by_wave = observation.get
        for wave in waves:
            for commit in commit_fns:
                commit(wave)
            yield counts_by_wave[str(wave)]


def _write_progress(folder: Folder, completed: int, total: int) -> None:
    log.info("Saved results for %d of %d keys", completed, total)
    progress = {"completed": completed, "remaining": total - completed, "total": total}
    folder.put(
        "progress.json",
        json.dumps(progress | {"timestamp": datetime.now(UTC).isoformat()}),
    )
