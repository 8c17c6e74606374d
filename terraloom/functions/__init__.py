"""Column expressions. All use only built-in Spark functions, so they run inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once, even inside a higher-order array function."""
    return transform(array(value), body)[0]
