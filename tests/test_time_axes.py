"""Test rasters with non-standard or unparseable time axis units."""

from datetime import date

import pytest

from terraloom.plans.rasters.dated_grids import (
    raster_collection_refresh,
    raster_cube_export,
)
from tests.building import Run

UNITS = {
    "padded": "days since 1800-01-01",
    "loose": "Days since 1800-1-1 0:0",
    "unknown": "moons since the flood",
}
PIXEL = {"band": 1, "px_row": 0, "px_col": 0, "value": 1.0}
PIXELS = [
    PIXEL | {"layer": layer, "time_units": units, "time_offset": 31.0}
    for layer, units in UNITS.items()
]


@pytest.mark.parametrize(
    "job, loose_units, dated, reported",
    [
        (raster_cube_export, False, ["padded"], ["loose", "unknown"]),
        (raster_cube_export, True, ["loose", "padded"], ["unknown"]),
        (raster_collection_refresh, True, ["loose", "padded"], ["unknown"]),
    ],
)
def test_every_time_axis_is_parsed_or_reported(
    spark, make_data, out_dir, job, loose_units, dated, reported
):
    data_dir = make_data(raster_pixels=[*PIXELS, PIXEL | {"layer": "timeless"}])
    run = Run.of(job, spark, data_dir, out_dir, loose_units=loose_units)
    assert run.values("layer", "asset_date") == [
        (layer, date(1800, 2, 1)) for layer in dated
    ]
    assert sorted(row["layer"] for row in run.output("undated_steps_json")) == reported
