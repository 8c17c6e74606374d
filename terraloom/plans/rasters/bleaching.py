"""Rasterize coral bleaching reports onto the common grid."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from terraloom.functions.geometry import is_valid_coordinate
from terraloom.functions.grids import COMMON_GRID, EARTH_RADIUS_KM, Grid
from terraloom.jobs import CheckFailed, job
from terraloom.scratch import stage
from terraloom.sources.inputs import read_vector_layer
from terraloom.sources.outputs import Outputs


def yearly_cell_counts(points: DataFrame, grid: Grid = COMMON_GRID) -> DataFrame:
    """Count points with a year and valid coordinates, returning (obs_year, px_row, px_col, n_alerts)."""
    row, col = grid.cell_of("longitude", "latitude")
    return (
        points.filter(
            F.col("props.obs_year").isNotNull()
            & is_valid_coordinate("longitude", "latitude")
        )
        .groupBy(
            F.col("props.obs_year").alias("obs_year"),
            row.alias("px_row"),
            col.alias("px_col"),
        )
        .agg(count("*").alias("n_alerts"))
    )


def check_grid_covers_earth(spark: SparkSession, grid: Grid) -> None:
    total_km2 = (
        grid.n_cols
        * spark.range(grid.n_rows).agg(F.sum(grid.cell_area_km2("id"))).first()[0]
    )
    if not math.isclose(total_km2, 4 * math.pi * EARTH_RADIUS_KM**2):
        raise CheckFailed(
            f"The grid's cells add up to {total_km2:,.0f} square kilometres, not the Earth's surface."
        )


@job
def bleaching_cell_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the number of bleaching reports per grid cell, partitioned by year."""
    points = read_vector_layer(spark, data_dir, "bleaching")
    counts = stage(yearly_cell_counts(points))
    outputs = Outputs(spark, out_dir)
    outputs.table("bleaching_grids", split_by=["obs_year"]).replace(counts)
    n_used = counts.agg(zeroifnull(F.sum("n_alerts"))).first()[0]
    outputs.report("bleaching_grids", used=n_used, skipped=points.count() - n_used)
    return counts


@job
def bleached_area_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total area of grid cells with bleaching reports for each year."""
    check_grid_covers_earth(spark, COMMON_GRID)
    return (
        yearly_cell_counts(read_vector_layer(spark, data_dir, "bleaching"))
        .groupBy("obs_year")
        .agg(
            count("*").alias("n_cells"),
            F.sum(COMMON_GRID.cell_area_km2("px_row")).alias("area_km2"),
        )
    )
