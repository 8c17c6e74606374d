"""Aggregate ship-based ocean pH samples by one-degree cell and depth bin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    collect_list,
    count,
    lit,
    map_from_entries,
    struct,
)

from terraloom.functions.classes import right_closed_bin
from terraloom.functions.grids import Grid
from terraloom.functions.numbers import floor_div
from terraloom.jobs import job
from terraloom.sources.files import split_fields
from terraloom.sources.inputs import read_landed_lines
from terraloom.sources.outputs import Outputs

SAMPLE_FIELDS = {
    "obs_year": "int",
    "latitude": "double",
    "longitude": "double",
    "depth": "double",
    "ph": "double",
}
MISSING_MEASUREMENT = -9999
NO_SAMPLES = -1.0
# The edges of the 32 depth bins, in metres.
DEPTH_EDGES = (
    0,
    10,
    20,
    30,
    50,
    75,
    100,
    125,
    150,
    200,
    250,
    *range(300, 1501, 100),
    1750,
    *range(2000, 5501, 500),
)
OCEAN_GRID = Grid.world(1.0)
CELL_KEY = ["grid_row", "grid_col"]


def bin_samples(lines: DataFrame) -> DataFrame:
    """Return (obs_year, grid_row, grid_col, depth_bin, ph) for complete samples within the grid and depth range."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    row, col = OCEAN_GRID.cell_of(longitude, latitude)
    return (
        split_fields(lines, ",", SAMPLE_FIELDS)
        .filter(
            (F.col("n_fields") == len(SAMPLE_FIELDS))
            & (F.col("ph") != MISSING_MEASUREMENT)
        )
        .filter(
            (latitude >= -90)
            & (latitude < 90)
            & (longitude >= -180)
            & (longitude < 180)
        )
        .withColumn("depth_bin", right_closed_bin("depth", DEPTH_EDGES))
        .dropna(subset=["obs_year", "depth_bin"])
        .select(
            "obs_year", row.alias("grid_row"), col.alias("grid_col"), "depth_bin", "ph"
        )
    )


@job
def ocean_depth_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the pH samples per year, cell and depth bin."""
    return (
        bin_samples(read_landed_lines(spark, data_dir, "ocean"))
        .groupBy("obs_year", *CELL_KEY, "depth_bin")
        .agg(count("*").alias("n_samples"), avg("ph").alias("mean_ph"))
    )


@job
def ocean_full_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write mean pH as a dense global grid with one band per depth bin, using -1 where there are no samples."""
    depth_bins = range(len(DEPTH_EDGES) - 1)
    bands = (
        coalesce(F.col("means")[depth_bin], lit(NO_SAMPLES)) for depth_bin in depth_bins
    )
    cell_means = (
        bin_samples(read_landed_lines(spark, data_dir, "ocean"))
        .groupBy(*CELL_KEY, "depth_bin")
        .agg(avg("ph").alias("ph"))
        .groupBy(*CELL_KEY)
        .agg(map_from_entries(collect_list(struct("depth_bin", "ph"))).alias("means"))
    )
    cells = spark.range(OCEAN_GRID.n_rows * OCEAN_GRID.n_cols).select(
        F.col("id").cast("int").alias("cell_id"),
        floor_div("id", OCEAN_GRID.n_cols).cast("int").alias("grid_row"),
        (F.col("id") % OCEAN_GRID.n_cols).cast("int").alias("grid_col"),
    )
    grid = cells.join(cell_means, CELL_KEY, "left").select(
        "cell_id", *CELL_KEY, array(*bands).alias("ph_by_depth")
    )
    return Outputs(spark, out_dir).save("ocean_ph_grid", grid)
