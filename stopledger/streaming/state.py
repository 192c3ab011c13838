"""Stateful stream deduplication that handles arbitrarily late and heavily duplicated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas partial aggregation combines them
    before the shuffle. A row is new if its min and max batch timestamps are equal.
    """
    timestamped = df.withColumn("batch_time", F.current_timestamp())
    flagged = timestamped.groupBy(*df.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged.filter("is_new").drop("is_new")
