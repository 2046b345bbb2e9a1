"""Containment of polygons with slanted edges against the JTS geometry library
that ships with Spark (made-up random shapes)."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from zonal.operators.containment import relate


def _wkt(geom):
    return "MULTIPOLYGON (" + ", ".join(
        "(" + ", ".join("(" + ", ".join(f"{x!r} {y!r}" for x, y in ring) + ")" for ring in part) + ")" for part in geom) + ")"


def _star(rnd):
    cx, cy, r = -87 + rnd.uniform(-1, 1), 41 + rnd.uniform(-1, 1), rnd.uniform(0.2, 1)
    turns = sorted(rnd.uniform(0, 2 * math.pi) for _ in range(rnd.randint(4, 12)))
    ring = [(cx + r * rnd.uniform(0.5, 1) * math.cos(t), cy + r * rnd.uniform(0.5, 1) * math.sin(t)) for t in turns]
    return [[[*ring, ring[0]]]]


@pytest.fixture(scope="module")
def reader(spark):
    return spark._jvm.org.locationtech.jts.io.WKTReader()


@pytest.fixture(scope="module")
def shapes(reader):
    rnd = random.Random(5)
    return [g for g in (_star(rnd) for _ in range(150)) if reader.read(_wkt(g)).isValid()]


def _pairs(kind, shapes, reader):
    rnd = random.Random(9)
    if kind == "itself":
        return [(g, g) for g in shapes]
    if kind == "other":
        return [(rnd.choice(shapes), rnd.choice(shapes)) for _ in range(300)]
    if kind == "shared border":
        out = []
        for g in shapes:
            ring = g[0][0]
            for a, b in zip(ring[1:-2], ring[2:-1]):
                piece = [[[ring[0], a, b, ring[0]]]]
                if reader.read(_wkt(piece)).isValid():
                    out += [(piece, g), (g, piece)]
        return out
    out = []
    for outer in shapes:
        for inner in rnd.sample(shapes, 20):
            if reader.read(_wkt(outer)).contains(reader.read(_wkt(inner))):
                ringed = [[outer[0][0], inner[0][0][::-1]]]
                both = [*ringed, *inner]
                if reader.read(_wkt(ringed)).isValid():
                    out += [(inner, ringed), (ringed, inner), (ringed, outer), (outer, ringed)]
                    out += [(both, outer)] if reader.read(_wkt(both)).isValid() else []
    return out


@pytest.mark.parametrize("kind", ["itself", "other", "shared border", "hole"])
def test_relation_matches_jts(kind, shapes, reader):
    pairs = _pairs(kind, shapes, reader)
    assert len(pairs) > 20
    for a, b in pairs:
        x, y = reader.read(_wkt(a)), reader.read(_wkt(b))
        arrays = [[[np.array(r) for r in part] for part in g] for g in (a, b)]
        assert relate(*arrays) == (x.within(y), x.relate(y, "T********"))
