"""Map projections, based on J. P. Snyder, "Map Projections: A Working Manual" (1987). Angles are in degrees."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    asin,
    atan,
    atan2,
    atanh,
    cbrt,
    coalesce,
    cos,
    degrees,
    exp,
    greatest,
    hypot,
    least,
    lit,
    log,
    radians,
    signum,
    sin,
    struct,
    tan,
    try_divide,
    when,
)

from terraloom.functions import ColumnOrName

WGS84_RADIUS = 6378137.0


class Bounds(NamedTuple):
    west: Column
    south: Column
    east: Column
    north: Column


class Projection(ABC):
    """A map projection split into two steps, so the expensive latitude step runs only once per row of a global grid."""

    @abstractmethod
    def parallel(self, latitude: Column) -> Column:
        """Compute the latitude-dependent term used by `along`."""

    @abstractmethod
    def along(self, lat_term: Column, longitude: Column) -> Column:
        """Return the point's projected coordinates as `struct<x, y>`."""

    @abstractmethod
    def footprint(self, bbox: Bounds) -> Bounds:
        """Return geographic bounds enclosing a projected bounding box. They may extend past the antimeridian."""

    def project(self, longitude: Column, latitude: Column) -> Column:
        return self.along(self.parallel(latitude), longitude)

    def shows(self, x: Column, y: Column) -> Column:
        """Check whether projected coordinates correspond to a location on Earth."""
        return lit(True)


def web_mercator(
    longitude: ColumnOrName, latitude: ColumnOrName
) -> tuple[Column, Column]:
    """Project longitude and latitude to Web Mercator x and y, in metres."""
    isometric_lat = log(tan(math.pi / 4 + radians(latitude) / 2))
    return WGS84_RADIUS * radians(longitude), WGS84_RADIUS * isometric_lat


def wrap_longitude(longitude: Column) -> Column:
    """Wrap a longitude into (-180, 180]. The input must be less than 360 degrees out of range."""
    return longitude + when(longitude <= -180, 360).when(
        longitude > 180, -360
    ).otherwise(0)


def _nearest_to_zero(low: Column, high: Column) -> Column:
    return greatest(low, least(high, lit(0.0)))


def _max_abs(low: Column, high: Column) -> Column:
    return greatest(F.abs(low), F.abs(high))


@dataclass(frozen=True)
class Geographic(Projection):
    """Identity projection of longitude and latitude, for grids that differ only in origin or cell size."""

    def parallel(self, latitude: Column) -> Column:
        return latitude

    def along(self, lat_term: Column, longitude: Column) -> Column:
        return struct(longitude.alias("x"), lat_term.alias("y"))

    def shows(self, x: Column, y: Column) -> Column:
        return (F.abs(x) <= 180) & (F.abs(y) <= 90)

    def footprint(self, bbox: Bounds) -> Bounds:
        return bbox


@dataclass(frozen=True)
class Mollweide(Projection):
    """Mollweide equal-area projection (ESRI:54009), commonly used for population grids."""

    radius: float = WGS84_RADIUS

    @property
    def half_height(self) -> float:
        return math.sqrt(2) * self.radius

    def parallel(self, latitude: Column) -> Column:
        # Solve delta - sin(delta) = target with Newton's method, where delta is pi minus twice the auxiliary angle.
        # The cube-root initial guess comes from the leading term, so five iterations converge at every latitude.
        target = math.pi * (1 - sin(radians(F.abs(latitude))))

        def newton_step(delta: Column, rhs: Column) -> Column:
            return delta - coalesce(
                try_divide(delta - sin(delta) - rhs, 1 - cos(delta)), lit(0.0)
            )

        root = aggregate(array_repeat(target, 5), cbrt(6 * target), newton_step)
        return signum(latitude) * (math.pi - root) / 2

    def along(self, lat_term: Column, longitude: Column) -> Column:
        x = longitude / 90 * cos(lat_term)
        y = sin(lat_term)
        return struct(
            (self.half_height * x).alias("x"), (self.half_height * y).alias("y")
        )

    def shows(self, x: Column, y: Column) -> Column:
        return hypot(x / 2, y) <= self.half_height

    def footprint(self, bbox: Bounds) -> Bounds:
        def auxiliary_angle(y: Column) -> Column:
            return asin(greatest(lit(-1.0), least(lit(1.0), y / self.half_height)))

        def latitude_at(y: Column) -> Column:
            sin_lat = (2 * auxiliary_angle(y) + sin(2 * auxiliary_angle(y))) / math.pi
            return degrees(asin(greatest(lit(-1.0), least(lit(1.0), sin_lat))))

        def longitude_extremes(x: Column) -> list[Column]:
            y_values = _nearest_to_zero(bbox.south, bbox.north), _max_abs(
                bbox.south, bbox.north
            )
            return [
                90 * x / (self.half_height * cos(auxiliary_angle(y))) for y in y_values
            ]

        west = greatest(least(*longitude_extremes(bbox.west)), lit(-180.0))
        east = least(greatest(*longitude_extremes(bbox.east)), lit(180.0))
        return Bounds(west, latitude_at(bbox.south), east, latitude_at(bbox.north))


@dataclass(frozen=True)
class PolarStereographic(Projection):
    """Polar stereographic projection. The sign of `true_scale_latitude` selects the pole."""

    true_scale_latitude: float
    central_meridian: float
    # The Hughes 1980 ellipsoid, which sea-ice products use.
    semi_major: float = 6378273.0
    semi_minor: float = 6356889.449

    @property
    def _pole(self) -> float:
        return math.copysign(1.0, self.true_scale_latitude)

    @property
    def _eccentricity(self) -> float:
        return math.sqrt(1 - (self.semi_minor / self.semi_major) ** 2)

    @property
    def _scale(self) -> float:
        """Factor that converts tan(conformal colatitude / 2) to distance from the pole in metres."""
        e = self._eccentricity
        phi = math.radians(abs(self.true_scale_latitude))
        parallel_radius = (
            self.semi_major * math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)
        )
        return parallel_radius / (
            math.tan(math.pi / 4 - phi / 2)
            * math.exp(e * math.atanh(e * math.sin(phi)))
        )

    def parallel(self, latitude: Column) -> Column:
        e = self._eccentricity
        phi = radians(self._pole * latitude)
        return self._scale * tan(math.pi / 4 - phi / 2) * exp(e * atanh(e * sin(phi)))

    def along(self, lat_term: Column, longitude: Column) -> Column:
        theta = radians(longitude - self.central_meridian)
        return struct(
            (lat_term * sin(theta)).alias("x"),
            (-self._pole * lat_term * cos(theta)).alias("y"),
        )

    def longitude(self, x: Column, y: Column) -> Column:
        # Subtracting from 0.0 avoids a negative zero, which would shift the pole's longitude by 180 degrees.
        return wrap_longitude(
            self.central_meridian + degrees(atan2(x, 0.0 - self._pole * y))
        )

    def latitude(self, x: Column, y: Column) -> Column:
        conformal_lat = math.pi / 2 - 2 * atan(hypot(x, y) / self._scale)
        e2 = self._eccentricity**2
        # Series coefficients for converting conformal to geodetic latitude, keyed by angle multiple.
        coeffs = {
            2: e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360,
            4: 7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520,
            6: 7 * e2**3 / 120 + 81 * e2**4 / 1120,
            8: 4279 * e2**4 / 161280,
        }
        correction = sum(
            coeff * sin(multiple * conformal_lat) for multiple, coeff in coeffs.items()
        )
        return self._pole * degrees(conformal_lat + correction)

    def footprint(self, bbox: Bounds) -> Bounds:
        near_x = _nearest_to_zero(bbox.west, bbox.east)
        near_y = _nearest_to_zero(bbox.south, bbox.north)
        nearest_lat = self.latitude(near_x, near_y)
        furthest_lat = self.latitude(
            _max_abs(bbox.west, bbox.east), _max_abs(bbox.south, bbox.north)
        )
        mid_x = (bbox.west + bbox.east) / 2
        mid_y = (bbox.south + bbox.north) / 2
        # Longitude offset of each corner from the bounding box centre, measured as an angle at the pole.
        lon_offsets = [
            self._pole * degrees(atan2(mid_x * y - mid_y * x, mid_x * x + mid_y * y))
            for x in (bbox.west, bbox.east)
            for y in (bbox.south, bbox.north)
        ]
        mid_lon = self.longitude(mid_x, mid_y)
        contains_pole = (near_x == 0) & (near_y == 0)
        south, north = (
            (furthest_lat, nearest_lat)
            if self._pole > 0
            else (nearest_lat, furthest_lat)
        )
        west = when(contains_pole, -180.0).otherwise(mid_lon + least(*lon_offsets))
        east = when(contains_pole, 180.0).otherwise(mid_lon + greatest(*lon_offsets))
        return Bounds(west, south, east, north)


ARCTIC = PolarStereographic(true_scale_latitude=70, central_meridian=-45)  # EPSG:3411
ANTARCTIC = PolarStereographic(true_scale_latitude=-70, central_meridian=0)  # EPSG:3412
