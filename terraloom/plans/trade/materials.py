"""Analyze national accounts of material extraction, trade and consumption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, concat_ws, size

from terraloom.jobs import job
from terraloom.operators.pairs import pairs_within_groups, cross_join_within_groups
from terraloom.operators.regression import (
    collect_in_hash_order,
    rank_fits,
    score_point_arrays,
)
from terraloom.scratch import stage
from terraloom.sources.files import split_fields
from terraloom.sources.inputs import read_landed_lines
from terraloom.sources.outputs import Outputs

ACCOUNT_FIELDS = {
    "country": "string",
    "flow": "string",
    "product": "string",
    "product_group": "string",
    "year": "string",
    "value": "double",
}
PAIR_KEY = ["series_x", "series_y"]


def material_panel(lines: DataFrame, year: int) -> DataFrame:
    """Return (file_path, series, country, value) for every series and country per file; unreported values are null."""
    values = stage(
        split_fields(lines, ";", ACCOUNT_FIELDS)
        .filter((col("n_fields") == len(ACCOUNT_FIELDS)) & (col("year") == str(year)))
        .dropna(subset=["country", "flow", "product", "value"])
        .groupBy(
            "file_path", concat_ws(":", "flow", "product").alias("series"), "country"
        )
        .agg(F.max("value").alias("value"))
    )
    series, countries = (
        values.select("file_path", name).distinct() for name in ("series", "country")
    )
    return cross_join_within_groups(series, countries, ["file_path"]).join(
        values, ["file_path", "series", "country"], "left"
    )


@job
def material_flow_regressions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = 2015,
    test_size: int = 30,
    max_skipped: int = 9,
) -> DataFrame:
    """Fit pairwise regressions between material flows across countries, and evaluate them on held-out countries."""
    panel = material_panel(read_landed_lines(spark, data_dir, "materials"), year)
    series = stage(
        panel.groupBy("file_path", "series").agg(
            collect_in_hash_order("country", value="value").alias("figures")
        )
    )
    # All series in a file list the same countries in the same order, so pairs are scored without another shuffle.
    array_cols = {
        "name": "b.figures.name",
        "x": "b.figures.value",
        "y": "a.figures.value",
    }
    points = arrays_zip(
        *(col(col_name).alias(field) for field, col_name in array_cols.items())
    )
    scores = (
        score_point_arrays(
            pairs_within_groups(series, ["file_path"], "series"), points, test_size
        )
        .withColumns({"series_x": col("b.series"), "series_y": col("a.series")})
        .drop("a", "b")
    )
    fits = rank_fits(scores, ["file_path"], PAIR_KEY, max_skipped)
    ranked = fits.filter(col("fit_rank").isNotNull()).select(
        "file_path", "fit_rank", *PAIR_KEY, "r_squared", "skipped"
    )
    Outputs(spark, out_dir).export_json("material_fits", ranked)
    return fits.select(
        "file_path",
        *PAIR_KEY,
        col("n_used").alias("n_countries"),
        size("skipped").cast("bigint").alias("n_skipped"),
        col("tested").alias("test_countries"),
        "r_squared",
        "fit_rank",
    )
