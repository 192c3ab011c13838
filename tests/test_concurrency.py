import threading
import time

import pytest

from stopledger.concurrency import side_by_side


def endless_job(spark):
    return (
        spark.range(10**15, numPartitions=2).selectExpr("max(xxhash64(id))").collect()
    )


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(4, timeout=30)

    def run_step(row_count):
        barrier.wait()
        return spark.range(row_count).count(), sc.getLocalProperty(
            "spark.scheduler.pool"
        )

    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        with side_by_side(spark) as submit:
            futures = [submit(run_step, row_count) for row_count in (1, 2, 3)]
            barrier.wait()
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert [future.result(timeout=0) for future in futures] == [
        (row_count, "nightly") for row_count in (1, 2, 3)
    ]
    assert not sc.getJobTags()


@pytest.mark.parametrize("fails_in_a_step", [False, True])
def test_first_error_cancels_other_jobs_and_is_raised_after_they_stop(
    spark, fails_in_a_step
):
    with pytest.raises(ZeroDivisionError), side_by_side(spark) as submit:
        futures = [
            submit(endless_job, spark),
            submit(lambda: time.sleep(0.6) or endless_job(spark)),
        ]
        submit(divmod, 1, 0) if fails_in_a_step else divmod(1, 0)
    assert all("cancelled" in str(future.exception(timeout=0)) for future in futures)
