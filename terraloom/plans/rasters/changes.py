"""Compute per-cell changes between consecutive dates of time-series rasters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dense_rank

from terraloom.functions.dates import loose_time_axis_date
from terraloom.functions.grids import mask_implausible
from terraloom.jobs import job
from terraloom.operators.joins import skew_safe_join
from terraloom.plans.rasters.dated_grids import TIME_STEP_KEY
from terraloom.scratch import stage
from terraloom.sources.inputs import read_input
from terraloom.sources.outputs import Outputs

CELL_KEY = ["layer", "px_row", "px_col"]


def with_changes(cells: DataFrame, n_steps: int) -> DataFrame:
    """Add `value_change`, `running_mean` and `n_values`. Expects one `value` per cell and `step` index.

    The windows use range frames on `step` rather than row frames, so a cell's missing steps count as gaps.
    """
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("step")
    rolling_window = cell_window.rangeBetween(1 - n_steps, 0)
    return cells.select(
        "*",
        (col("value") - F.max("value").over(cell_window.rangeBetween(-1, -1))).alias(
            "value_change"
        ),
        avg("value").over(rolling_window).alias("running_mean"),
        count("value").over(rolling_window).cast("int").alias("n_values"),
    )


@job
def raster_change_over_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, n_steps: int = 3
) -> DataFrame:
    """Write each cell's rolling mean and change since the layer's previous date, partitioned by layer and date.

    The mean covers the cell's values on the layer's last `n_steps` dates, and `n_values` counts those values.
    Bands with the same date are averaged. Bands with time units or an offset but no parseable date are reported.
    """
    if n_steps < 1:
        raise ValueError("The running mean needs at least one step.")
    outputs = Outputs(spark, out_dir)
    pixels = read_input(spark, data_dir, "raster_pixels")
    bands = (
        pixels.select("band", *TIME_STEP_KEY)
        .dropna("all", subset=["time_units", "time_offset"])
        .distinct()
    )
    bands = stage(
        bands.withColumn("grid_date", loose_time_axis_date("time_units", "time_offset"))
    )
    outputs.warn(
        "undated_bands",
        bands.filter(col("grid_date").isNull()),
        "bands have a time that can't be read",
    )

    # This window only processes one row per layer and time step.
    step_index = dense_rank().over(Window.partitionBy("layer").orderBy("grid_date"))
    steps = stage(bands.drop("band").dropna().distinct().withColumn("step", step_index))
    # Repartition by cell so that the band aggregation and the window functions share one shuffle.
    masked = pixels.withColumn("value", mask_implausible())
    dated = skew_safe_join(masked, steps, TIME_STEP_KEY).select(
        *CELL_KEY, "grid_date", "step", "value"
    )
    cells = (
        dated.repartition(*CELL_KEY)
        .groupBy(*CELL_KEY, "grid_date", "step")
        .agg(avg("value").alias("value"))
    )
    table = outputs.table("change_grids", split_by=["layer", "grid_date"])
    table.replace(with_changes(cells, n_steps).drop("step"))
    return table.read()
