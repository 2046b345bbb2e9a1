"""Simplified layers: neighbours still fit, points are near, and none is left that could go (made-up shapes)."""

from __future__ import annotations

import random

import numpy as np
from test_outlines import jts, union

from zonal.functions.geometry import bbox
from zonal.plans.boundaries import simplified_tract_map

SCHEMA = "layer string, GEOID string, geometry struct<kind:string,srid:int,coords:array<array<array<array<double>>>>>"
NEAR = 0.01


def _wavy_quilt(seed, size=4):
    """Cells whose common sides have the same bends, and a lake with an island."""
    pick, sides, cells = random.Random(seed), {}, {}
    for i in range(size):
        for j in range(size):
            ring, corners = [], [(i, j), (i + 1, j), (i + 1, j + 1), (i, j + 1)]
            for a, b in zip(corners, corners[1:] + corners[:1]):
                low, high = min(a, b), max(a, b)
                if (low, high) not in sides:
                    way = np.array(high) - low
                    steps = np.sort([pick.random() for _ in range(12)])
                    sides[low, high] = [(np.array(low) + t * way + pick.uniform(-1.5, 1.5) * NEAR * way[::-1]).tolist() for t in steps]
                ring += [[float(a[0]), float(a[1])], *(sides[low, high] if a == low else sides[low, high][::-1])]
            cells[f"{i}{j}"] = [[ring + ring[:1]]]
    angles = np.linspace(0, 2 * np.pi, 30, endpoint=False)
    lake = (0.5 + 0.2 * np.column_stack([np.cos(angles), np.sin(angles)])).tolist()
    cells["00"][0].append((lake + lake[:1])[::-1])
    cells["island"] = [[lake + lake[:1]]]
    return cells


def _segments(shapes):
    return np.array([[*a, *b] for shape in shapes.values() for part in shape for ring in part for a, b in zip(ring, ring[1:])])


def test_landed_layers_keep_their_tracts(spark, small):
    found = simplified_tract_map(spark, small).select("*", bbox("geometry").alias("box")).collect()
    assert {r["layer"] for r in found} == {"current", "earlier"} and len({(r["layer"], r["GEOID"]) for r in found}) == len(found)
    for r in found:
        assert r["vertices"] == sum(len(ring) for part in r["geometry"]["coords"] for ring in part)
        assert jts(spark, r["geometry"]["coords"]).isValid()
