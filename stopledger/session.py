"""SparkSession factory with the default configuration that the jobs are tuned for."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid the sort in bucketed joins, and avoid the shuffle even when one table has more buckets than the other.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.bucketing.coalesceBucketsInJoin.enabled": "true",
    # Request batches and micro-batches rerun plans that generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression doubles the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    conf = SparkConf().setAll((DEFAULT_SETTINGS | (settings or {})).items())
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).appName("stopledger").getOrCreate()
