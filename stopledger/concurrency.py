"""Concurrent submission of independent Spark jobs, so that short jobs and straggler tasks don't leave cores idle."""

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_EXCEPTION, Future, wait
from contextlib import contextmanager
from typing import Any

from pyspark import InheritableThread
from pyspark.sql import SparkSession

CANCEL_INTERVAL_SECONDS = 0.2

SubmitFn = Callable[..., Future]


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[SubmitFn]:
    """Yield ``submit(fn, *args)``, which runs a function in its own thread and returns a future.

    Threads inherit the caller's job group, tags and scheduler pool. The context manager waits for all threads before
    exiting, so none keeps writing in the background. On the first error, in a thread or in the ``with`` block, the
    threads' Spark jobs are cancelled and that error is raised.
    """
    sc = spark.sparkContext
    job_tag = f"stopledger-{uuid.uuid4().hex}"
    futures, errors = [], []

    def run(future: Future, fn: Callable[..., Any], *args: Any) -> None:
        try:
            sc.addJobTag(job_tag)
            future.set_result(fn(*args))
        except BaseException as error:
            errors.append(error)
            future.set_exception(error)

    def submit(fn: Callable[..., Any], *args: Any) -> Future:
        future = Future()
        InheritableThread(run, args=(future, fn, *args), session=spark).start()
        futures.append(future)
        return future

    try:
        yield submit
        wait(futures, return_when=FIRST_EXCEPTION)
    except BaseException as error:
        errors.append(error)
    # Cancel repeatedly, because a single cancellation misses a thread that is between two Spark jobs.
    while wait(futures, CANCEL_INTERVAL_SECONDS).not_done:
        sc.cancelJobsWithTag(job_tag)
    if errors:
        raise errors[0]
