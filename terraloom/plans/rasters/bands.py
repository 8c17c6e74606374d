"""Merge and stack raster bands cell by cell."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when, zeroifnull

from terraloom.functions.grids import COMMON_GRID, mask_nodata
from terraloom.jobs import job
from terraloom.operators.reshape import to_wide
from terraloom.sources.inputs import read_raster_layer, read_input
from terraloom.sources.outputs import Outputs

CELL_KEY = ["px_row", "px_col"]
# The sea-level rise, in metres, of the flood scenarios in bands 1 to 10.
SCENARIO_METRES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 5.0, 10.0, 20.0, 30.0)


@job
def sea_level_band_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the flood scenarios into one grid of the minimum sea-level rise that floods each cell (0 if none)."""
    first_flooded_band = zeroifnull(F.min(when(col("value") == 1, col("band"))))
    merged = (
        read_raster_layer(spark, data_dir, "sea_level")
        .filter(col("band").between(1, len(SCENARIO_METRES)))
        .groupBy(*CELL_KEY)
        .agg(first_flooded_band.alias("first_band"))
        .withColumn("rise_m", get(lit([0.0, *SCENARIO_METRES]), "first_band"))
    )
    return Outputs(spark, out_dir).save("flooding_rise", merged)


@job
def raster_band_stack(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    layers: Sequence[str] = ("threat_1", "threat_2", "threat_3"),
    max_value: float = 2_000_000.0,
    nodata: float = -1.0,
) -> DataFrame:
    """Stack single-band layers into one grid with a common nodata value.

    Each band column stores its layer name and the nodata value as column metadata.
    """
    band_columns = {layer: f"band_{number}" for number, layer in enumerate(layers, 1)}
    pixels = (
        read_input(spark, data_dir, "raster_pixels")
        .filter(col("layer").isin(*layers) & (col("band") == 1))
        .withColumn("value", when(col("value") <= max_value, mask_nodata()))
    )
    stacked = to_wide(pixels, CELL_KEY, "layer", "value", band_columns).select(
        *CELL_KEY,
        *(
            coalesce(band, lit(nodata)).alias(
                band, metadata={"band_name": layer, "nodata": nodata}
            )
            for layer, band in band_columns.items()
        ),
    )
    outputs = Outputs(spark, out_dir)
    saved = outputs.save("stacked_grid", stacked)
    outputs.report(
        "stacked_grid", band_names=list(layers), nodata=nodata, grid=asdict(COMMON_GRID)
    )
    return saved
