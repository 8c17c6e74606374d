"""Value binning and classification for alert levels, depth bins and map colours."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, get, least, lit, try_divide, when

from terraloom.functions import ColumnOrName, as_column


def classify_by_breaks(value: ColumnOrName, breaks: Sequence[Column | float]) -> Column:
    """Return the class index: the number of breaks <= `value`. A value equal to a break falls in the upper class."""
    return sum((as_column(value) >= edge).cast("int") for edge in breaks)


def label_by_breaks(
    value: ColumnOrName, breaks: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label for the class assigned by `classify_by_breaks`. Expects `len(breaks) + 1` labels."""
    return get(lit(list(labels)), classify_by_breaks(value, breaks))


def right_closed_bin(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the zero-based index of the (lower, upper] bin containing the value, or null if out of range."""
    value = as_column(value)
    bin_index = when(value <= edges[0], lit(None).cast("int"))
    for i, upper in enumerate(edges[1:]):
        bin_index = bin_index.when(value <= upper, i)
    return bin_index


def equal_interval_class(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName, n_classes: int
) -> Column:
    """Bin the value into `n_classes` equal intervals of [low, high].

    `high` falls in the last class, and a zero-width range returns 0.
    """
    value = as_column(value)
    low = as_column(low)
    high = as_column(high)
    class_index = coalesce(
        floor(try_divide(n_classes * (value - low), high - low)), lit(0)
    )
    return least(class_index, lit(n_classes - 1)).cast("int")


def fixed_width_class(value: ColumnOrName, width: float, n_classes: int) -> Column:
    """Bin the value into `n_classes` fixed-width intervals starting at 0.

    The upper bound falls in the last class, and out-of-range values return null.
    """
    value = as_column(value)
    class_index = least(floor(value / width), lit(n_classes - 1))
    return when(value.between(0, width * n_classes), class_index.cast("int"))
