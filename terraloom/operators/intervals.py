"""Operations on closed intervals: merging overlaps and bucketing for point-in-interval range joins."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    log,
    sequence,
)

from terraloom.functions.dates import epoch_micros, to_micros
from terraloom.functions.numbers import floor_div

TIME_BUCKET_KEY = ["_bucket_width", "_bucket"]
_MIN_BUCKET_WIDTH = timedelta(hours=8)
_BUCKET_GROWTH_FACTOR = 16


def merge_intervals(
    intervals: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    gap: int | timedelta,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge the intervals in each group that overlap or are at most `gap` apart.

    Each group is sorted in a single task, so callers should pre-aggregate points into intervals, e.g. by time bucket.
    """
    window = Window.partitionBy(*group_cols).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_opens", col(start_col) > prev_max_end + lit(gap))
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy(*group_cols, "_run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(aggregate.alias(name) for name, aggregate in (aggregates or {}).items()),
        )
        .drop("_run")
    )


def bucket_by_time(
    events: DataFrame, time_col: str, intervals: DataFrame, start_col: str, end_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add the `TIME_BUCKET_KEY` columns to both sides, turning a range join into an equi-join.

    The bucket width scales with each interval's duration, so even a very long interval spans at most two buckets.
    Events are replicated once per width in use, and share exactly one bucket with each interval that contains them.
    A shared bucket doesn't imply containment, so the caller must still apply the range predicate.
    """
    width = col("_bucket_width")
    start_micros = epoch_micros(start_col)
    end_micros = epoch_micros(end_col)
    min_width = to_micros(_MIN_BUCKET_WIDTH)
    exponent = ceil(
        log(
            float(_BUCKET_GROWTH_FACTOR),
            greatest((end_micros - start_micros) / min_width, lit(1.0)),
        )
    )
    intervals_with_width = intervals.filter(col(start_col) <= col(end_col)).withColumn(
        "_bucket_width",
        (min_width * F.pow(lit(_BUCKET_GROWTH_FACTOR), exponent)).cast("bigint"),
    )
    widths = intervals_with_width.agg(collect_set(width)).scalar()
    return (
        events.withColumn("_bucket_width", explode(widths)).withColumn(
            "_bucket", floor_div(epoch_micros(time_col), width)
        ),
        intervals_with_width.withColumn(
            "_bucket",
            explode(
                sequence(floor_div(start_micros, width), floor_div(end_micros, width))
            ),
        ),
    )
