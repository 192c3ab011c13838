"""Manage shared storage directories for intermediate tables and default job output."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stopledger.folders import Folder
from stopledger.functions import alias_columns

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Stored as a Spark local property, so it is scoped to the current thread and threads that inherit from it.
SCRATCH_PROPERTY = "stopledger.scratch"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stopledger-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path. An application's paths share a parent directory so that they can expire together."""
    app_dir = f"stopledger-{spark.sparkContext.applicationId}"
    return (
        f"{get_shared_folder(spark).rstrip('/')}/{app_dir}/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new unique output path."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_folder_path(spark, "output")
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path for an intermediate table, cleaned up by any enclosing ``releasing_scratch`` block."""
    scratch_dir = spark.sparkContext.getLocalProperty(SCRATCH_PROPERTY)
    return (
        f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"
        if scratch_dir
        else new_folder_path(spark, prefix)
    )


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created in the block. DataFrames that read them become invalid."""
    sc = spark.sparkContext
    folder = Folder(spark, new_folder_path(spark, "scratch"))
    previous_scratch_dir = sc.getLocalProperty(SCRATCH_PROPERTY)
    sc.setLocalProperty(SCRATCH_PROPERTY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(SCRATCH_PROPERTY, previous_scratch_dir)
        folder.remove()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to shared storage and read it back.

    The result survives executor loss and has its lineage truncated. Parquet also gives the optimizer accurate size
    statistics, which determine whether a downstream join can broadcast it.
    """
    path = new_scratch_path(frame.sparkSession, "stage")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stage_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``stage``, but also return aggregate metrics observed during the write, without an extra job."""
    observation = Observation()
    staged = stage(frame.observe(observation, *alias_columns(aggregates)))
    return staged, observation.get


def stage_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Like ``stage``, but also return the row count."""
    staged, metrics = stage_with_metrics(frame, rows=F.count(F.lit(1)))
    return staged, metrics["rows"]
