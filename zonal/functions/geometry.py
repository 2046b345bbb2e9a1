"""Column expressions over the geometry struct.

Geometry is ``struct<kind string, srid int, coords array<array<array<array<double>>>>>``:
parts -> rings -> vertices -> [x, y], the GeoJSON nesting.  Everything here
is a JVM-side higher-order function; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vertices(geom: Column | str) -> Column:
    """All vertices of all rings and parts, as array<array<double>>."""
    return F.flatten(F.flatten(_c(geom).getField("coords")))


def is_empty(geom: Column | str) -> Column:
    """True for null geometry or geometry with no parts (or no vertices)."""
    g = _c(geom)
    return g.isNull() | g.getField("coords").isNull() | (F.coalesce(F.size(vertices(g)), F.lit(0)) <= 0)


def has_parts(geom: Column | str) -> Column:
    g = _c(geom)
    return g.isNotNull() & g.getField("coords").isNotNull() & (F.size(g.getField("coords")) > 0)


def n_vertices(geom: Column | str) -> Column:
    return F.size(vertices(geom)).cast("long")


def bbox(geom: Column | str) -> Column:
    """struct(xmin, ymin, xmax, ymax) over every vertex (holes included).

    Fields are never null (NaN for a geometry without vertices, which
    callers drop first): nullable fields would make the optimizer add
    not-null filters that evaluate the vertex scans a second time."""
    v = vertices(geom)
    xs = F.transform(v, lambda p: p[0])
    ys = F.transform(v, lambda p: p[1])
    nan = F.lit(float("nan"))
    return F.struct(
        F.coalesce(F.array_min(xs), nan).alias("xmin"),
        F.coalesce(F.array_min(ys), nan).alias("ymin"),
        F.coalesce(F.array_max(xs), nan).alias("xmax"),
        F.coalesce(F.array_max(ys), nan).alias("ymax"),
    )


def standard_geojson(geom: Column | str) -> Column:
    """GeoJSON text that map tools read: a Polygon's coordinates are its rings,
    a MultiPolygon's its parts; null for null geometry."""
    g = _c(geom)
    parts = g.getField("coords")
    rings = F.coalesce(F.get(parts, F.lit(0)), F.array())
    coordinates = F.when(g.getField("kind") == "Polygon", F.to_json(rings)).otherwise(F.to_json(parts))
    return F.concat(F.lit('{"type":"'), g.getField("kind"), F.lit('","coordinates":'), coordinates, F.lit("}"))


def with_srid(geom: Column | str, srid: int) -> Column:
    """Declare the coordinate system; moves no coordinates."""
    g = _c(geom)
    return F.when(g.isNotNull(), g.withField("srid", F.lit(srid)))


def as_geometry(coords: str, srid: int = 4269) -> Column:
    """The geometry struct of the parts in ``coords``."""
    kind = F.when(F.size(coords) > 1, "MultiPolygon").otherwise("Polygon")
    return F.struct(kind.alias("kind"), F.lit(srid).alias("srid"), F.col(coords).alias("coords"))


def ring_signed_area_expr(ring: str) -> str:
    """SQL for the shoelace signed area of a closed ring (positive: counter-clockwise)."""
    return (
        f"aggregate(sequence(0, greatest(size({ring}) - 2, 0)), cast(0 as double), "
        f"(acc, i) -> acc + CASE WHEN size({ring}) < 2 THEN 0D ELSE "
        f"{ring}[i][0] * {ring}[i + 1][1] - {ring}[i + 1][0] * {ring}[i][1] END) / 2"
    )


def ring_problems(geom: str) -> Column:
    """Distinct ring-level problems of the geometry column named ``geom``:
    unclosed_ring, short_ring, shell_clockwise, hole_counterclockwise
    (array<string>, possibly empty; null geometry gives an empty array)."""
    area = ring_signed_area_expr("r")
    per_ring = F.expr(
        f"flatten(transform(coalesce(`{geom}`.coords, array()), p -> flatten(transform(p, (r, j) -> array("
        "CASE WHEN size(r) > 0 AND (r[0][0] != r[size(r) - 1][0] OR r[0][1] != r[size(r) - 1][1]) "
        "THEN 'unclosed_ring' END, "
        "CASE WHEN size(r) < 4 THEN 'short_ring' END, "
        f"CASE WHEN j = 0 AND {area} < 0 THEN 'shell_clockwise' END, "
        f"CASE WHEN j > 0 AND {area} > 0 THEN 'hole_counterclockwise' END)))))"
    )
    return F.array_compact(per_ring)
