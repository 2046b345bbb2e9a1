"""Repaired shapes against the JTS geometry library that ships with Spark (made-up, deliberately broken shapes)."""

from __future__ import annotations

import random

import pytest
from builders import box
from test_outlines import jts

from zonal.operators.repair import repair

SCHEMA = "id string, geometry struct<kind:string,srid:int,coords:array<array<array<array<double>>>>>"


def _ring(*corners):
    return [[float(x), float(y)] for x, y in [*corners, corners[0]]]


def _square(x0, y0, x1, y1):
    return _ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


OUTER = _square(0, 0, 10, 10)
KNOWN = {  # shape, area, parts of the true shape
    "square": ([[OUTER]], 100, 1),
    "clockwise": ([[OUTER[::-1]]], 100, 1),
    "bow tie": ([[_ring((0, 0), (4, 4), (4, 0), (0, 4))]], 8, 2),
    "hole": ([[OUTER, _square(2, 2, 4, 4)]], 96, 1),
    "hole touches the shell": ([[OUTER, _ring((5, 0), (6, 3), (4, 3))]], 97, 1),
    "hole along the shell": ([[OUTER, _square(0, 2, 4, 4)]], 92, 1),
    "hole across the shell": ([[OUTER, _square(8, 2, 12, 4)]], 96, 1),
    "hole outside": ([[OUTER, _square(12, 2, 14, 4)]], 100, 1),
    "holes in a row cut the shape": ([[OUTER, _ring((0, 5), (5, 4), (5, 6)), _ring((5, 4), (10, 5), (5, 6))]], 90, 2),
    "two holes touch": ([[OUTER, _square(2, 2, 4, 4), _square(4, 4, 6, 6)]], 92, 1),
    "hole in a hole": ([[OUTER, _square(2, 2, 8, 8), _square(3, 3, 5, 5)]], 64, 1),
    "parts side by side": ([[OUTER], [_square(10, 0, 20, 10)]], 200, 1),
    "parts touch in a point": ([[OUTER], [_square(10, 10, 20, 20)]], 200, 2),
    "parts overlap": ([[OUTER], [_square(5, 5, 15, 15)]], 175, 1),
    "island in a hole": ([[OUTER, _square(2, 2, 8, 8)], [_square(4, 4, 6, 6)]], 68, 2),
    "spike": ([[_ring((0, 0), (10, 0), (10, 10), (10, 14), (10, 10), (0, 10))]], 100, 1),
    "pinched": ([[_ring((0, 0), (4, 0), (2, 2), (4, 4), (0, 4), (2, 2))]], 8, 2),
    "no area": ([[_ring((0, 0), (3, 3), (5, 5))]], 0, 0),
}


def _repaired(spark, shapes):
    rows = [(name, ("Polygon", 4269, shape)) for name, shape in shapes.items()]
    return {r["id"]: r for r in repair(spark.createDataFrame(rows, SCHEMA), ["id"]).collect()}


def test_known_shapes(spark):
    got = _repaired(spark, {name: shape for name, (shape, *_) in KNOWN.items()})
    for name, (shape, area, parts) in KNOWN.items():
        fixed = got[name]["coords"]
        assert (name, got[name]["faulty"]) == (name, not _valid(spark, shape))
        assert (name, got[name]["area"], len(fixed)) == (name, pytest.approx(area), parts)
        if fixed:
            assert _valid(spark, fixed) and jts(spark, fixed).getArea() == pytest.approx(area)


def _valid(spark, parts):
    """A single part is judged as a polygon, several as a multipolygon."""
    shape = jts(spark, parts)
    return (shape.getGeometryN(0) if len(parts) == 1 else shape).isValid()


def _odd_area(ring):
    """Area enclosed an odd number of times, in strips between all heights where edges end or cross."""
    edges = list(zip(ring, ring[1:]))
    cuts = {p[1] for p in ring}
    for i, ((ax, ay), (bx, by)) in enumerate(edges):
        for (cx, cy), (dx, dy) in edges[:i]:
            turn = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
            if turn:
                t, u = ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / turn, ((cx - ax) * (by - ay) - (cy - ay) * (bx - ax)) / turn
                if 0 < t < 1 and 0 < u < 1:
                    cuts.add(ay + t * (by - ay))
    cuts, total = sorted(cuts), 0.0
    for low, high in zip(cuts, cuts[1:]):
        y = (low + high) / 2
        xs = sorted(ax + (y - ay) / (by - ay) * (bx - ax) for (ax, ay), (bx, by) in edges if (ay <= y) != (by <= y))
        total += (high - low) * sum(b - a for a, b in zip(xs[::2], xs[1::2]))
    return total


def test_random_tangles(spark):
    pick = random.Random(4)
    shapes = {str(i): [[_ring(*[(pick.random(), pick.random()) for _ in range(pick.randint(3, 12))])]] for i in range(60)}
    got = _repaired(spark, shapes)
    for name, shape in shapes.items():
        assert got[name]["faulty"] == (not jts(spark, shape).isValid())
        assert got[name]["area"] == pytest.approx(_odd_area(shape[0][0]))
        assert jts(spark, got[name]["coords"]).isValid()


def test_without_rings(spark):
    rows = [("null", None), ("empty", ("Polygon", 4269, [])), ("short", ("Polygon", 4269, [[[[0.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]])), ("box", box(0, 0, 1, 1))]
    got = {r["id"]: (r["faulty"], r["area"], len(r["coords"])) for r in repair(spark.createDataFrame(rows, SCHEMA), ["id"]).collect()}
    assert got == {"short": (True, 0, 0), "box": (False, 1, 1)}


def test_shapes_are_repaired_where_they_are_read(spark, capsys):
    """A layer has many times more edges than shapes, so edges are not sent around."""
    layer = spark.createDataFrame([("box", box(0, 0, 1, 1))], SCHEMA)
    repair(layer, ["id"]).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan and "Join" not in plan
