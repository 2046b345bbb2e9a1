"""Map projection between NAD83 degrees and New York Long Island state plane
(EPSG:2263, US survey feet), as JVM-side column expressions.

Lambert conformal conic with two standard parallels on the GRS 1980
ellipsoid (Snyder, Map Projections: A Working Manual, USGS PP 1395, ch. 15).
The inverse latitude uses Snyder's closed-form series for the conformal
latitude, so the expression tree stays small.  NAD83 is taken as WGS84
(they differ by about a metre).  Only vertices move.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# EPSG:2263 parameters: GRS 1980 ellipsoid, standard parallels 40°40' N and
# 41°02' N, origin 40°10' N 74° W, false easting 300000 m, false northing 0.
SEMI_MAJOR_M = 6378137.0
INVERSE_FLATTENING = 298.257222101
STANDARD_PARALLEL_1 = 40 + 40 / 60
STANDARD_PARALLEL_2 = 41 + 2 / 60
ORIGIN_LATITUDE = 40 + 10 / 60
ORIGIN_LONGITUDE = -74.0
FALSE_EASTING_FT = 984250.0
FALSE_NORTHING_FT = 0.0
# US survey foot: 1200/3937 m
FEET_PER_METRE = 3937.0 / 1200.0

STATE_PLANE_SRID = 2263
NAD83_SRID = 4269
WGS84_SRID = 4326

_F = 1.0 / INVERSE_FLATTENING
_E2 = 2 * _F - _F * _F
_E = math.sqrt(_E2)


def _m(phi: float) -> float:
    return math.cos(phi) / math.sqrt(1 - _E2 * math.sin(phi) ** 2)


def _t(phi: float) -> float:
    return math.tan(math.pi / 4 - phi / 2) / ((1 - _E * math.sin(phi)) / (1 + _E * math.sin(phi))) ** (_E / 2)


_P1, _P2 = math.radians(STANDARD_PARALLEL_1), math.radians(STANDARD_PARALLEL_2)
_N = (math.log(_m(_P1)) - math.log(_m(_P2))) / (math.log(_t(_P1)) - math.log(_t(_P2)))
_AF = SEMI_MAJOR_M * _m(_P1) / (_N * _t(_P1) ** _N)  # a * F, metres
_RHO0 = _AF * _t(math.radians(ORIGIN_LATITUDE)) ** _N
_L0 = math.radians(ORIGIN_LONGITUDE)

# series coefficients for latitude from conformal latitude
_C2 = _E2 / 2 + 5 * _E2**2 / 24 + _E2**3 / 12 + 13 * _E2**4 / 360
_C4 = 7 * _E2**2 / 48 + 29 * _E2**3 / 240 + 811 * _E2**4 / 11520
_C6 = 7 * _E2**3 / 120 + 81 * _E2**4 / 1120
_C8 = 4279 * _E2**4 / 161280


def _lit(v: float) -> Column:
    return F.lit(float(v))


def forward_xy(lon: Column, lat: Column) -> tuple[Column, Column]:
    """(x, y) in US survey feet for longitude/latitude in degrees."""
    phi = F.radians(lat)
    sin_phi = F.sin(phi)
    t = F.tan(_lit(math.pi / 4) - phi / 2) / F.pow(
        (_lit(1) - _lit(_E) * sin_phi) / (_lit(1) + _lit(_E) * sin_phi), _lit(_E / 2)
    )
    rho = _lit(_AF) * F.pow(t, _lit(_N))
    theta = _lit(_N) * (F.radians(lon) - _lit(_L0))
    x = rho * F.sin(theta) * _lit(FEET_PER_METRE) + _lit(FALSE_EASTING_FT)
    y = (_lit(_RHO0) - rho * F.cos(theta)) * _lit(FEET_PER_METRE) + _lit(FALSE_NORTHING_FT)
    return x, y


def inverse_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    """(longitude, latitude) in degrees for state-plane feet."""
    dx = (x - _lit(FALSE_EASTING_FT)) / _lit(FEET_PER_METRE)
    dy = _lit(_RHO0) - (y - _lit(FALSE_NORTHING_FT)) / _lit(FEET_PER_METRE)
    rho = F.sqrt(dx * dx + dy * dy)  # n > 0
    t = F.pow(rho / _lit(_AF), _lit(1 / _N))
    theta = F.atan2(dx, dy)
    lon = F.degrees(theta / _lit(_N) + _lit(_L0))
    chi = _lit(math.pi / 2) - 2 * F.atan(t)
    phi = (
        chi
        + _lit(_C2) * F.sin(2 * chi)
        + _lit(_C4) * F.sin(4 * chi)
        + _lit(_C6) * F.sin(6 * chi)
        + _lit(_C8) * F.sin(8 * chi)
    )
    return lon, F.degrees(phi)


def _map_vertices(geom: Column, fn, srid: int) -> Column:
    def vertex(v):
        a, b = fn(v[0], v[1])
        return F.array(a, b)

    coords = F.transform(
        geom.getField("coords"),
        lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)),
    )
    return F.when(
        geom.isNotNull(),
        F.struct(geom.getField("kind").alias("kind"), F.lit(srid).alias("srid"), coords.alias("coords")),
    )


def to_state_plane(geom: Column | str) -> Column:
    """Geometry in NAD83 degrees to EPSG:2263 feet (srid 2263)."""
    g = F.col(geom) if isinstance(geom, str) else geom
    return _map_vertices(g, forward_xy, STATE_PLANE_SRID)


def to_wgs84(geom: Column | str) -> Column:
    """Geometry in EPSG:2263 feet to degrees labelled WGS84 (srid 4326)."""
    g = F.col(geom) if isinstance(geom, str) else geom
    return _map_vertices(g, inverse_lonlat, WGS84_SRID)


def to_degrees(geom: Column | str) -> Column:
    """Geometry of any system known here in degrees, told by its srid: NAD83 and
    WGS84 stay as they are, state-plane feet are converted.  Another srid, or
    none, fails the job."""
    g = F.col(geom) if isinstance(geom, str) else geom
    srid = g.getField("srid")
    unknown = F.raise_error(F.concat(F.lit("unknown coordinate system: srid "), F.coalesce(srid.cast("string"), F.lit("null"))))
    return (F.when(g.isNull() | srid.isin(NAD83_SRID, WGS84_SRID), g)
            .when(srid == STATE_PLANE_SRID, to_wgs84(g)).otherwise(unknown))
