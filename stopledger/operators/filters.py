"""Filter on expressions that are expensive to evaluate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as the column ``name`` and drop the rows where it is null.

    The optimizer would push a plain filter below the projection and evaluate the expression twice. It can't push a
    filter through a generator, and exploding a single-element array has negligible cost.
    """
    return df.withColumn(name, F.explode(F.array(value))).filter(
        F.col(name).isNotNull()
    )
