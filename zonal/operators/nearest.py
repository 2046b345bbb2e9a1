"""Nearest shapes to points, however far.

Points look at the shapes in the grid cells around theirs.  A shape nearer than a
cell's side cannot lie outside these, so a point that finds one is done; the others
go on with cells twice as wide.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.operators.containment import all_rings, edges_of, locate
from zonal.operators.spatial import compare, prepare
from zonal.session import cut_lineage


def point_distance(x: float, y: float, polygon: list) -> tuple[float]:
    """Distance from a point to the nearest point of a polygon; 0 inside and on its border, not in its holes."""
    edges = edges_of(all_rings(polygon))
    if locate(x, y, edges)[0] >= 0:
        return (0.0,)
    a, way = edges[:, :2], edges[:, 2:] - edges[:, :2]
    at = np.clip(((np.array([x, y]) - a) * way).sum(1) / np.maximum((way * way).sum(1), 1e-300), 0, 1)
    return (float(np.hypot(*(a + at[:, None] * way - (x, y)).T).min()),)


def nearest(points: DataFrame, shapes: DataFrame, point_id: str, shape_ids: Sequence[str], tie: float = 0.0) -> DataFrame:
    """(``point_id``, ``shape_ids``, ``distance``) of the shapes nearest to every point.

    ``points`` has ``x`` and ``y`` in the units of the shapes' ``geometry``.  Shapes at most
    ``tie`` farther than the nearest count too.  Points with a null coordinate have none,
    shapes without geometry are never nearest."""
    boxes = prepare(shapes, shape_ids)
    extent = boxes.agg(F.avg(F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")))).first()[0]
    seeking = cut_lineage(points.where("x is not null and y is not null").select(point_id, "x", "y").distinct())
    found, side = None, max(extent or 1.0, 10 * tie, 1e-9)
    while extent is not None and not seeking.isEmpty():
        def cell(c, step=0):
            return F.floor(F.col(c) / side) + step

        around = seeking.withColumn("cx", F.explode(F.sequence(cell("x", -1), cell("x", 1)))).withColumn("cy", F.explode(F.sequence(cell("y", -1), cell("y", 1))))
        held = boxes.withColumn("cx", F.explode(F.sequence(cell("xmin"), cell("xmax")))).withColumn("cy", F.explode(F.sequence(cell("ymin"), cell("ymax"))))
        off = F.hypot(F.greatest(F.col("xmin") - F.col("x"), F.col("x") - F.col("xmax"), F.lit(0.0)),
                      F.greatest(F.col("ymin") - F.col("y"), F.col("y") - F.col("ymax"), F.lit(0.0)))
        near = around.join(held, ["cx", "cy"]).where(off <= side).select(point_id, "x", "y", *shape_ids).distinct()
        measured = compare(near, [point_id, *shape_ids], ["x", "y"], shapes, shape_ids, "distance double", point_distance)
        measured = cut_lineage(measured)
        least = measured.groupBy(point_id).agg(F.min("distance").alias("least")).where(F.col("least") + tie <= side)
        done = measured.join(least, point_id).where(F.col("distance") <= F.col("least") + tie).drop("least")
        found = done if found is None else found.union(done)
        seeking = cut_lineage(seeking.join(least, point_id, "left_anti"))
        side *= 2
    return _no_rows(points, shapes, point_id, shape_ids) if found is None else found


def _no_rows(points: DataFrame, shapes: DataFrame, point_id: str, shape_ids: Sequence[str]) -> DataFrame:
    """No rows, in the form of :func:`nearest`."""
    return points.select(point_id).limit(0).crossJoin(shapes.select(*shape_ids).limit(0)).withColumn("distance", F.lit(0.0))
