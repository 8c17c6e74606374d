"""Split time-series rasters into one grid per layer and date."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    isnull,
    lead,
    lit,
    when,
)

from terraloom.functions.dates import epoch_millis, loose_time_axis_date, time_axis_date
from terraloom.functions.grids import mask_nodata, mask_implausible
from terraloom.jobs import job
from terraloom.operators.loading import upsert
from terraloom.operators.ranking import top_rows
from terraloom.scratch import stage
from terraloom.sources.inputs import read_input
from terraloom.sources.outputs import Outputs
from terraloom.sources.tables import FILE_COLUMN

GRID_KEY = ["layer", "asset_date"]
TIME_STEP_KEY = ["layer", "time_units", "time_offset"]
PIXEL_SCHEMA = (
    "layer string, band int, px_row int, px_col int, asset_date date, value double"
)
EXPORT_NODATA = -9999.0
LAST_PERIOD_DAYS = 31


def decode_time_steps(
    pixels: DataFrame, outputs: Outputs, loose_units: bool
) -> DataFrame:
    """Decode `asset_date` once per distinct time step rather than once per pixel.

    Steps with units or an offset but no parseable date are dropped and reported in `undated_steps`.
    """
    decode_date = loose_time_axis_date if loose_units else time_axis_date
    raw_steps = (
        pixels.select(*TIME_STEP_KEY)
        .dropna("all", subset=["time_units", "time_offset"])
        .distinct()
    )
    steps = stage(
        raw_steps.withColumn("asset_date", decode_date("time_units", "time_offset"))
    )
    outputs.warn(
        "undated_steps",
        steps.filter(isnull("asset_date")).select(*TIME_STEP_KEY),
        "time steps give no date",
    )
    return steps.dropna()


def get_latest_grids(df: DataFrame, n_dates: int) -> DataFrame:
    """Return the latest `n_dates` dates per layer, ranked by `recency` (1 is the latest)."""
    return top_rows(
        df.select(*GRID_KEY).distinct(),
        [desc("asset_date")],
        n_dates,
        "recency",
        per=["layer"],
    )


@job
def raster_collection_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_dates: int = 5,
    clear_first: bool = False,
    loose_units: bool = False,
) -> DataFrame:
    """Add new grids to the collection and retain only each layer's latest dates, in a single write.

    With `loose_units`, time units like 'Days since 1800-1-1' are also accepted.
    """
    outputs = Outputs(spark, out_dir)
    collection = outputs.table("grid_collection", PIXEL_SCHEMA, split_by=GRID_KEY)
    if clear_first:
        collection.clear()
    pixels = read_input(spark, data_dir, "raster_pixels")
    steps = decode_time_steps(pixels, outputs, loose_units)
    stored_keys = (
        collection.read()
        .select(*GRID_KEY)
        .distinct()
        .withColumn("is_stored", lit(True))
    )
    all_keys = (
        steps.select(*GRID_KEY)
        .distinct()
        .join(stored_keys, GRID_KEY, "full")
        .fillna(False)
    )
    grids = stage(all_keys.join(get_latest_grids(all_keys, n_dates), GRID_KEY, "left"))

    is_stored = col("is_stored")
    is_retained = col("recency").isNotNull()
    counts = grids.agg(
        count_if(is_stored).alias("existing"),
        count_if(is_retained & ~is_stored).alias("new"),
        count_if(is_stored & ~is_retained).alias("removed"),
    ).first()
    new_pixels = (
        pixels.join(
            steps.join(grids.filter(is_retained & ~is_stored), GRID_KEY, "left_semi"),
            TIME_STEP_KEY,
        )
        .withColumn("value", mask_nodata())
        .select(*collection.schema.names)
    )
    if counts.removed:
        expired = collection.read_with_files().join(
            grids.filter(~is_retained), GRID_KEY, "left_semi"
        )
        collection.swap(stage(expired.select(FILE_COLUMN).distinct()), new_pixels)
    elif counts.new or not collection.exists():
        collection.append(new_pixels)
    outputs.report("grid_collection", **counts.asDict())
    ranked = collection.read().join(grids, GRID_KEY)
    return ranked.select(
        "layer", "band", "px_row", "px_col", "asset_date", "recency", "value"
    )


def grid_periods(pixels: DataFrame) -> DataFrame:
    """Return one row per exported grid with its pixel statistics and validity period (until the layer's next date)."""
    is_nodata = col("value") == EXPORT_NODATA
    next_date = lead("asset_date").over(
        Window.partitionBy("layer").orderBy("asset_date")
    )
    return (
        pixels.groupBy(*GRID_KEY)
        .agg(
            count("*").alias("n_pixels"),
            count_if(is_nodata).alias("n_empty"),
            avg(when(~is_nodata, col("value"))).alias("mean_value"),
        )
        .withColumn(
            "period_end", coalesce(next_date, date_add("asset_date", LAST_PERIOD_DAYS))
        )
        .withColumns(
            {
                "start_ms": epoch_millis("asset_date"),
                "end_ms": epoch_millis("period_end"),
            }
        )
        .select(
            *GRID_KEY,
            "period_end",
            "start_ms",
            "end_ms",
            "n_pixels",
            "n_empty",
            "mean_value",
        )
    )


@job
def raster_cube_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    history: Literal["full", "last_n", "latest"] = "full",
    n_dates: int = 5,
    loose_units: bool = False,
) -> DataFrame:
    """Export time-series rasters as dated grids with -9999 as nodata, and list the grids with their periods.

    `history` selects all dates, each layer's last `n_dates` or only its latest. Grids are upserted by layer and
    date; other stored grids are unchanged. With `loose_units`, time units like 'Days since 1800-1-1' are also
    accepted.
    """
    outputs = Outputs(spark, out_dir)
    pixels = read_input(spark, data_dir, "raster_pixels")
    steps = decode_time_steps(pixels, outputs, loose_units)
    if history != "full":
        steps = steps.join(
            get_latest_grids(steps, {"last_n": n_dates, "latest": 1}[history]),
            GRID_KEY,
            "left_semi",
        )
    table = outputs.table("dated_grids", PIXEL_SCHEMA, split_by=GRID_KEY)
    dated = pixels.join(steps, TIME_STEP_KEY).withColumn(
        "value", coalesce(mask_implausible(), lit(EXPORT_NODATA))
    )
    upsert(table, dated.select(*table.schema.names), GRID_KEY)
    return grid_periods(table.read())
