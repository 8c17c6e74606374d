"""Cell coordinates and nodata masking for regular grids."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import floor, radians, sin, when

from terraloom.functions import ColumnOrName, as_column
from terraloom.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371
# Values outside this range are treated as nodata sentinels that the file did not declare.
PLAUSIBLE_VALUE_RANGE = (-9990.0, 1e19)


@dataclass(frozen=True)
class Grid:
    """A grid of square cells, with rows indexed southward and columns eastward from the north-west corner."""

    west: float
    north: float
    cell: float
    n_rows: int
    n_cols: int

    @classmethod
    def world(cls, cell_size: float) -> "Grid":
        return cls(
            -180.0, 90.0, cell_size, round(180 / cell_size), round(360 / cell_size)
        )

    def x(self, col: ColumnOrName) -> Column:
        """Return the x coordinate of a column's western edge. Accepts fractions: `col + 0.5` gives its centre."""
        return self.west + self.cell * as_column(col)

    def y(self, row: ColumnOrName) -> Column:
        """Return the y coordinate of a row's northern edge. Accepts fractions: `row + 0.5` gives its centre."""
        return self.north - self.cell * as_column(row)

    def col_at(self, x: ColumnOrName) -> Column:
        """Return the fractional column index of an x coordinate. Inverse of `x`."""
        return (as_column(x) - self.west) / self.cell

    def row_at(self, y: ColumnOrName) -> Column:
        """Return the fractional row index of a y coordinate. Inverse of `y`."""
        return (self.north - as_column(y)) / self.cell

    def cell_of(self, x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
        """Return the row and column of the cell containing a point. Cells include their southern and western edges."""
        row = round(self.north / self.cell) - 1 - floor(as_column(y) / self.cell)
        col = floor(as_column(x) / self.cell) - round(self.west / self.cell)
        return row.cast("int"), col.cast("int")

    def cell_area_km2(self, row: ColumnOrName) -> Column:
        """Return the area of one cell in the given row, assuming a spherical Earth and a grid in degrees."""
        top = self.y(row)
        sin_lat_diff = sin(radians(top)) - sin(radians(top - self.cell))
        return EARTH_RADIUS_KM**2 * sin_lat_diff * math.radians(self.cell)


COMMON_GRID = Grid.world(0.04)


def mask_nodata(
    value: ColumnOrName = "value", nodata: ColumnOrName = "nodata"
) -> Column:
    """Replace non-finite values and the declared nodata value with null."""
    value = as_column(value)
    return when(is_finite(value) & ~value.eqNullSafe(as_column(nodata)), value)


def mask_implausible(
    value: ColumnOrName = "value", nodata: ColumnOrName = "nodata"
) -> Column:
    """Like `mask_nodata`, but also mask undeclared sentinels such as -32767 or 1e20."""
    return when(
        as_column(value).between(*PLAUSIBLE_VALUE_RANGE), mask_nodata(value, nodata)
    )
