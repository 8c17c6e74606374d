"""Analyze yearly input-output tables of inter-industry trade and industry impacts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, try_divide, when

from terraloom.functions.numbers import finite_or_null, is_finite, relative_change
from terraloom.jobs import job
from terraloom.operators.columns import spread
from terraloom.operators.reshape import cross_join_axis
from terraloom.operators.series import with_streak, previous_year_value
from terraloom.scratch import stage
from terraloom.sources.inputs import read_input
from terraloom.sources.outputs import Outputs

# The pseudo-country and pseudo-industry of the input-output tables.
REST_OF_WORLD = "ROW"
ALL_INDUSTRIES = "Total"
# Trend labels for a year with no prior-year data, and for one with unchanged production or emissions.
FIRST_YEAR_TREND = "start record"
STABLE_TREND = "Rare case: world stable"
INDUSTRY_KEY = ["country", "industry"]
LINK_KEY = ["src_country", "src_industry", "dst_country", "dst_industry"]
# Relative tolerance for floating-point differences caused by summation order.
_ROUNDING_TOLERANCE = 1e-13


def is_trade() -> Column:
    return col("kind") == "trade"


def is_co2() -> Column:
    return (col("kind") == "impact") & col("category").contains("CO2")


def sum_value_where(condition: Column) -> Column:
    return F.sum(when(condition, col("value")))


def yearly_sums(flows: DataFrame) -> DataFrame:
    """Sum each industry's sales (`production`) and emissions (`co2`) per year, keeping only years that have both."""
    key_cols = (
        when(is_trade(), col(f"src_{name}")).otherwise(col(f"dst_{name}")).alias(name)
        for name in INDUSTRY_KEY
    )
    return (
        flows.filter(is_finite("value") & (is_trade() | is_co2()))
        .groupBy(*key_cols, "flow_year")
        .agg(
            sum_value_where(is_trade()).alias("production"),
            sum_value_where(is_co2()).alias("co2"),
        )
        .filter(col("country") != REST_OF_WORLD)
        .dropna()
    )


def classify_years(sums: DataFrame) -> DataFrame:
    """Add year-over-year changes, a `trend` label and the number of consecutive years with that trend."""

    def yoy_change(measure: str) -> Column:
        return relative_change(
            measure, previous_year_value(measure, INDUSTRY_KEY, "flow_year")
        )

    def get_direction(col_name: str) -> Column:
        return when(col(col_name) > _ROUNDING_TOLERANCE, "up").when(
            col(col_name) < -_ROUNDING_TOLERANCE, "down"
        )

    direction_label = concat(
        lit("Production "),
        get_direction("production_change"),
        lit(", emissions "),
        get_direction("co2_change"),
    )
    trend = when(col("is_first"), FIRST_YEAR_TREND).otherwise(
        coalesce(direction_label, lit(STABLE_TREND))
    )
    changes = {
        "production_change": yoy_change("production"),
        "co2_change": yoy_change("co2"),
        "is_first": previous_year_value("co2", INDUSTRY_KEY, "flow_year").isNull(),
    }
    classified = sums.withColumns(changes).withColumn("trend", trend).drop("is_first")
    return with_streak(classified, INDUSTRY_KEY, "flow_year", "trend")


@job
def trade_decoupling_streaks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reuse_sums: bool = False,
) -> DataFrame:
    """Compute the production and emissions trend, and its streak length, for each industry and year.

    Set `reuse_sums` to resume from the yearly sums saved by a previous run.
    """
    outputs = Outputs(spark, out_dir)
    sums = outputs.save_or_reuse(
        "industry_sums",
        yearly_sums(read_input(spark, data_dir, "trade_flows")),
        reuse_sums,
    )
    return outputs.save("industry_trends", classify_years(sums))


@job
def trade_growth_stories(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 1990,
    min_value: float = 500.0,
    min_ratio: float = 10.0,
) -> DataFrame:
    """Find trade links above `min_value` in `first_year` whose second-decade growth ratio exceeds `min_ratio`."""
    first, middle, last = years = (first_year, first_year + 10, first_year + 20)
    value_by_year = {year: sum_value_where(col("flow_year") == year) for year in years}
    return (
        read_input(spark, data_dir, "trade_flows")
        .filter(is_trade() & col("flow_year").isin(*years) & is_finite("value"))
        .filter(
            (col("src_industry") != ALL_INDUSTRIES)
            & (col("dst_industry") != ALL_INDUSTRIES)
        )
        .dropna(subset=LINK_KEY)
        .groupBy(*LINK_KEY)
        .agg(
            value_by_year[first].alias(f"value_{first}"),
            try_divide(value_by_year[middle], value_by_year[first]).alias(
                f"ratio_{middle}"
            ),
            try_divide(value_by_year[last], value_by_year[middle]).alias(
                f"ratio_{last}"
            ),
        )
        .filter(
            (col(f"value_{first}") > min_value) & (col(f"ratio_{last}") > min_ratio)
        )
    )


@job
def trade_partner_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trade per year, source country and destination country, filling missing combinations with zero."""
    key_cols = ["flow_year", "src_country", "dst_country"]
    totals = stage(
        read_input(spark, data_dir, "trade_flows")
        .filter(is_trade() & col("src_country").isNotNull())
        .groupBy(*key_cols)
        .agg(
            F.sum(finite_or_null("value")).alias("total_value"),
            count(finite_or_null("value")).alias("n_flows"),
        )
    )
    years, sources, destinations = (totals.select(name).distinct() for name in key_cols)
    matrix = cross_join_axis(
        spread(cross_join_axis(sources, years), "flow_year", "src_country"),
        destinations,
    )
    return matrix.join(totals, key_cols, "left").fillna(0)
