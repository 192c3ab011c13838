"""Column expressions. All use built-in Spark functions, except the tag scanner in ``markup``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Spark does no subexpression elimination in array functions."""
    return F.transform(F.array(value), lambda x: fn(x))[0]
