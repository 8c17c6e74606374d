"""Grouped least-squares regression using Spark's built-in aggregate functions."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    lit,
    map_from_entries,
    md5,
    regr_sxx,
    regr_sxy,
    regr_syy,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    transform_values,
    try_divide,
    try_element_at,
    when,
)

from terraloom.operators.columns import with_columns_evaluated_once
from terraloom.operators.joins import skew_safe_join
from terraloom.operators.ranking import add_row_numbers
from terraloom.scratch import stage

_PERFECT_FIT_TOLERANCE = 1e-7


def fit_seasonal_trends(
    df: DataFrame, series: Sequence[str], day_col: str, season_col: str, value_col: str
) -> DataFrame:
    """Fit `value = trend * day + levels[season]` for each series and stage the models.

    Each model also includes `n_rows`, `fewest_rows` (the row count of its smallest observed season) and `rmse`
    (divisor n). If no season has two distinct days, the trend is 0 and `has_trend` is false.

    Centring day and value within each season eliminates the levels and leaves a single slope to estimate, so only
    a few sums per season are shuffled, regardless of the size of the series.
    """
    season_stats = df.groupBy(*series, season_col).agg(
        count("*").alias("n"),
        (F.min(day_col) < F.max(day_col)).alias("spans_days"),
        avg(day_col).alias("mid_day"),
        avg(value_col).alias("mid_value"),
        regr_sxx(value_col, day_col).alias("sxx"),
        regr_sxy(value_col, day_col).alias("sxy"),
        regr_syy(value_col, day_col).alias("syy"),
    )
    has_trend = bool_or("spans_days")
    trend = when(has_trend, F.sum("sxy") / F.sum("sxx")).otherwise(0.0)
    residual_ss = greatest(F.sum("syy") - trend * F.sum("sxy"), lit(0.0))
    season_means = map_from_entries(
        collect_list(struct(season_col, struct("mid_day", "mid_value")))
    )
    fitted = season_stats.groupBy(*series).agg(
        F.sum("n").alias("n_rows"),
        F.min("n").alias("fewest_rows"),
        trend.alias("trend"),
        has_trend.alias("has_trend"),
        transform_values(
            season_means, lambda _, means: means.mid_value - trend * means.mid_day
        ).alias("levels"),
        sqrt(residual_ss / F.sum("n")).alias("rmse"),
        (residual_ss < _PERFECT_FIT_TOLERANCE * F.sum("syy")).alias("_doubtful"),
    )
    observation = Observation()
    models = stage(
        fitted.observe(observation, count_if("_doubtful").alias("n_doubtful"))
    )
    near_perfect_fits = models.filter("_doubtful")
    if not observation.get["n_doubtful"]:
        return models.drop("_doubtful")
    # For near-perfect fits, `residual_ss` suffers catastrophic cancellation, so recompute RMSE from the residuals.
    rmse = sqrt(avg(seasonal_residual(day_col, season_col, value_col) ** 2))
    recomputed = (
        skew_safe_join(df, near_perfect_fits, series)
        .groupBy(*series)
        .agg(rmse.alias("_measured"))
    )
    corrected = models.join(recomputed, list(series), "left").withColumn(
        "rmse", coalesce("_measured", "rmse")
    )
    return stage(corrected.drop("_doubtful", "_measured"))


def seasonal_residual(day_col: str, season_col: str, value_col: str) -> Column:
    """Return the residual of a row that has been joined to the model for its series."""
    return (
        col(value_col)
        - col("trend") * col(day_col)
        - try_element_at("levels", col(season_col))
    )


def collect_in_hash_order(entity_col: str, **value_cols: str) -> Column:
    """Aggregate each entity's `name` and `value_cols` into an array of structs sorted by the MD5 hash of the name.

    The order is deterministic and independent of the values. The array has one element per entity (country).
    """
    fields = (
        col(column).alias(field)
        for field, column in {"name": entity_col, **value_cols}.items()
    )
    return sort_array(collect_list(struct(md5(entity_col).alias("draw"), *fields)))


def _mean(values: Column) -> Column:
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))


def _has_variance(values: Column) -> Column:
    return array_min(values) < array_max(values)


def score_point_arrays(
    df: DataFrame, points: Column, test_size: int, min_train_size: int = 2
) -> DataFrame:
    """Regress y on x for each row's array of `points` (name, x, y) and score the fit on a holdout set.

    Points with a null x or y are listed in `skipped`. `n_used` counts the rest, whose first `test_size` form the
    holdout set, listed in `tested`. Both `tested` and `r_squared` are null if fewer than `min_train_size` training
    points remain. `r_squared` is also null if the training x or the test y is constant, and can be negative.
    """
    train, test = col("_training"), col("_test")

    def is_complete(point: Column) -> Column:
        return point.x.isNotNull() & point.y.isNotNull()

    def compute_moment(
        subset: Column, func: Callable[[Column, Column], Column]
    ) -> Column:
        return _mean(
            transform(
                subset,
                lambda point: func(point.x - col("_mid_x"), point.y - col("_mid_y")),
            )
        )

    skipped = F.filter(
        "_points", lambda point: ~is_complete(point) & point["name"].isNotNull()
    )
    slope = try_divide(
        compute_moment(train, lambda x, y: x * y),
        compute_moment(train, lambda x, _: x * x),
    )
    steps = [
        {"_points": points},
        {"_used": F.filter("_points", is_complete)},
        {
            "_test": F.slice("_used", 1, test_size),
            "_training": F.slice("_used", test_size + 1, size("_used")),
        },
        {
            "_mid_x": _mean(train.x),
            "_mid_y": _mean(train.y),
            "_tested_mid": _mean(test.y),
        },
        {"_slope": when(_has_variance(train.x) & _has_variance(test.y), slope)},
    ]
    test_mse = compute_moment(test, lambda x, y: (y - col("_slope") * x) ** 2)
    test_variance = _mean(transform(test.y, lambda y: (y - col("_tested_mid")) ** 2))
    has_enough_data = size(train) >= min_train_size
    return reduce(
        lambda acc, step: with_columns_evaluated_once(acc, **step), steps, df
    ).select(
        *df.columns,
        size("_used").cast("bigint").alias("n_used"),
        sort_array(skipped["name"]).alias("skipped"),
        when(has_enough_data, sort_array(test["name"])).alias("tested"),
        when(has_enough_data, 1 - try_divide(test_mse, test_variance)).alias(
            "r_squared"
        ),
    )


def holdout_scores(
    points: DataFrame, group_cols: Sequence[str], entity_col: str, test_size: int
) -> DataFrame:
    """Apply `score_point_arrays` to a table with one (`x`, `y`) row per group and entity.

    The holdout set is selected in the order given by `collect_in_hash_order`.
    """
    point_arrays = points.groupBy(*group_cols).agg(
        collect_in_hash_order(entity_col, x="x", y="y").alias("_listed")
    )
    return score_point_arrays(point_arrays, col("_listed"), test_size).drop("_listed")


def rank_fits(
    scores: DataFrame, per: Sequence[str], tiebreakers: Sequence[str], max_skipped: int
) -> DataFrame:
    """Add `fit_rank`, by descending `r_squared`, to the `holdout_scores` that skip at most `max_skipped` entities.

    Other fits get a null rank, as do perfect fits, which only indicate that one series was derived from the other.
    """
    is_eligible = coalesce(
        (col("r_squared") < 1) & (size("skipped") <= max_skipped), lit(False)
    )
    ranked = add_row_numbers(
        scores, [is_eligible.desc(), desc("r_squared"), *tiebreakers], "fit_rank", per
    )
    return ranked.withColumn("fit_rank", when(is_eligible, col("fit_rank").cast("int")))
