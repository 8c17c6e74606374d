"""Yearly series in long format. A series has one row per year, so per-series window partitions stay small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lag, last, posexplode, when

from terraloom.functions.numbers import relative_change


def fill_years(
    df: DataFrame,
    series: Sequence[str],
    year_col: str,
    value_col: str,
    start: int,
    end: int,
    together: Sequence[str] = (),
) -> DataFrame:
    """Return one row per year from `start` to `end` inclusive, for each series with a row in that range.

    Missing years get null, and duplicate years keep the maximum value. Each series is shuffled as a single row.
    The result is partitioned by the `together` columns, if given, so later windows over them avoid a shuffle.
    """
    yearly_values = array(
        *(
            F.max(when(col(year_col) == year, col(value_col)))
            for year in range(start, end + 1)
        )
    )
    packed_df = (
        df.filter(col(year_col).between(start, end))
        .groupBy(*series)
        .agg(yearly_values.alias("_yearly"))
    )
    if together:
        packed_df = packed_df.repartition(*together)
    return packed_df.select(
        *series, posexplode("_yearly").alias(year_col, value_col)
    ).withColumn(year_col, col(year_col) + start)


def with_yearly_changes(
    filled_df: DataFrame,
    series: Sequence[str],
    year_col: str,
    value_col: str,
    pad: bool = True,
) -> DataFrame:
    """Add year-over-year `abs_change` and `pct_change` columns to the output of `fill_years`.

    With `pad`, nulls are forward-filled before computing the relative change, so a missing year yields 0.
    """
    window = Window.partitionBy(*series).orderBy(year_col)
    level = last(value_col, ignorenulls=True).over(window) if pad else col(value_col)
    changes = {
        "abs_change": col(value_col) - lag(value_col).over(window),
        "pct_change": relative_change("_level", lag("_level").over(window)),
    }
    return filled_df.withColumn("_level", level).withColumns(changes).drop("_level")


def previous_year_value(value_col: str, series: Sequence[str], year_col: str) -> Column:
    """Return the column's value in the previous calendar year, or null if that year has no row."""
    window = Window.partitionBy(*series).orderBy(year_col)
    return when(
        lag(year_col).over(window) + 1 == col(year_col), lag(value_col).over(window)
    )


def with_streak(
    df: DataFrame,
    series: Sequence[str],
    year_col: str,
    label_col: str,
    output_col: str = "streak",
) -> DataFrame:
    """Add the number of consecutive years with the same `label_col` value, up to and including each row."""
    continues_streak = previous_year_value(label_col, series, year_col).eqNullSafe(
        col(label_col)
    )
    streak_start = F.max("_began").over(Window.partitionBy(*series).orderBy(year_col))
    return (
        df.withColumn("_began", when(~continues_streak, col(year_col)))
        .withColumn(output_col, col(year_col) - streak_start + 1)
        .drop("_began")
    )
