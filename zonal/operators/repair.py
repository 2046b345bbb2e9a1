"""Polygons whose borders cross themselves, found and put right.

Every edge of a shape is cut where it meets another.  What is left to decide is which
pieces have the shape on one side only: these bound the true shape.  A shape was in
order if that is all it had, in the same rings and parts.  Shapes have nothing to do
with each other here, so each is looked at where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.operators.borders import COORDS, NEAR
from zonal.operators.containment import locate
from zonal.operators.overlap import ring_area
from zonal.operators.rings import assemble, nest, trace
from zonal.operators.spatial import DECODED, decode_coords

#: how far beside a border its sides are looked at
BESIDE = 1e-11
#: boxes that are held against all others at once
_AT_ONCE = 256


def _meeting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of boxes ``(x, y, to_x, to_y)`` in ``a`` and ``b`` that come within ``NEAR`` of each other."""
    order, found = np.argsort(a[:, 0]), []
    for at in range(0, len(a), _AT_ONCE):
        own = order[at:at + _AT_ONCE]
        low, high = a[own, :2] - NEAR, a[own, 2:] + NEAR
        other = np.flatnonzero((b[:, :2] <= high.max(0)).all(1) & (b[:, 2:] >= low.min(0)).all(1))
        x, y, to_x, to_y = b[other].T
        i, j = np.nonzero((low[:, :1] <= to_x) & (low[:, 1:] <= to_y) & (high[:, :1] >= x) & (high[:, 1:] >= y))
        found.append((own[i], other[j]))
    return tuple(np.concatenate(side) for side in zip(*found))


def cut_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of ``edges`` (x, y, to_x, to_y) between all points where they meet, and each piece's edge.

    Points within ``NEAR`` of each other become the smallest of them."""
    boxes = np.hstack([np.minimum(edges[:, :2], edges[:, 2:]), np.maximum(edges[:, :2], edges[:, 2:])])
    way = edges[:, 2:] - edges[:, :2]
    i, j = _meeting(boxes, boxes)
    i, j = i[i < j], j[i < j]
    off, turn = edges[j, :2] - edges[i, :2], np.cross(way[i], way[j])
    with np.errstate(divide="ignore", invalid="ignore"):  # parallel edges do not cross
        at, other_at = np.cross(off, way[j]) / turn, np.cross(off, way[i]) / turn
    inside = (at > 0) & (at < 1) & (other_at > 0) & (other_at < 1)
    points = np.unique(np.vstack([edges.reshape(-1, 2), edges[i[inside], :2] + at[inside, None] * way[i[inside]]]), axis=0)

    i, j = _meeting(boxes, np.hstack([points, points]))
    off, square = points[j] - edges[i, :2], (way[i] ** 2).sum(1)
    along = (off * way[i]).sum(1)
    ends = (points[j] == edges[i, :2]).all(1) | (points[j] == edges[i, 2:]).all(1)
    on_edge = (along > 0) & (along < square) & (np.abs(np.cross(off, way[i])) <= NEAR * np.sqrt(square)) & ~ends
    every = np.arange(len(edges))
    edge = np.concatenate([every, i[on_edge], every])
    place = np.concatenate([np.full(len(edges), -1.0), (along / np.maximum(square, 1e-300))[on_edge], np.full(len(edges), 2.0)])
    stops = np.vstack([edges[:, :2], points[j[on_edge]], edges[:, 2:]])
    order = np.lexsort((stops[:, 1], stops[:, 0], place, edge))
    edge, stops = edge[order], stops[order]
    same = edge[1:] == edge[:-1]
    cut, edge = np.hstack([stops[:-1], stops[1:]])[same], edge[1:][same]

    points, ends = np.unique(cut.reshape(-1, 2), axis=0, return_inverse=True)
    i, j = _meeting(np.hstack([points, points]), np.hstack([points, points]))
    near = np.hypot(*(points[i] - points[j]).T) <= NEAR
    smallest = np.arange(len(points))
    np.minimum.at(smallest, i[near], j[near])
    cut = points[smallest[ends.ravel()]].reshape(-1, 4)
    real = (cut[:, :2] != cut[:, 2:]).any(1)
    return cut[real], edge[real]


def _inside(points: np.ndarray, edges: np.ndarray, part: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Whether points lie in what some part's shell encloses and none of its holes does."""
    inside = np.zeros(len(points), bool)
    for p in np.unique(part):
        own = locate(*points.T, edges[(part == p) & (ring == 0)]) > 0
        for r in np.unique(ring[(part == p) & (ring > 0)]):
            own &= locate(*points.T, edges[(part == p) & (ring == r)]) < 0
        inside |= own
    return inside


def _as_sets(parts: list[list[np.ndarray]]) -> set:
    """Parts as sets of rings, rings as sets of edges, whatever their direction and start."""
    return {frozenset(frozenset(frozenset(map(tuple, e.reshape(2, 2).tolist())) for e in np.hstack([r[:-1], r[1:]])) for r in part) for part in parts}


def true_shape(edges: np.ndarray, part: np.ndarray, ring: np.ndarray) -> tuple[bool, list, float]:
    """(faulty, parts, area) of a shape whose ``edges`` meet at their ends only."""
    points, ends = np.unique(edges.reshape(-1, 2), axis=0, return_inverse=True)
    if (np.bincount(ends.ravel()) == 2).all() and not part.any() and not ring.any() and len(found := trace(edges)) == 1:
        return False, *assemble([found[0] if np.cross(found[0][:-1], found[0][1:]).sum() > 0 else found[0][::-1]])
    low_high, first = np.unique(np.sort(ends.reshape(-1, 2), axis=1), axis=0, return_index=True)
    own = edges[first]
    way = own[:, 2:] - own[:, :2]
    aside = np.column_stack([-way[:, 1], way[:, 0]]) / np.hypot(*way.T)[:, None] * BESIDE
    middle = (own[:, :2] + own[:, 2:]) / 2
    left, right = (_inside(middle + side, edges, part, ring) for side in (aside, -aside))
    border = np.where(left[:, None], own, own[:, [2, 3, 0, 1]])[left != right]
    found = trace(border) if len(border) else []
    given = {}
    for e, p, r in zip(edges.reshape(-1, 2, 2).tolist(), part, ring):
        given.setdefault(p, {}).setdefault(r, []).append(frozenset(map(tuple, e)))
    same = len(low_high) == len(edges) == len(border) and _as_sets(nest(found)) == {frozenset(map(frozenset, rings.values())) for rings in given.values()}
    return not same, *assemble(found)


def put_right(shape: list[list[np.ndarray]]) -> tuple[bool, float, list]:
    """(faulty, area, parts) of the true shape of ``shape``, given as parts of rings."""
    # fewer than three points make no border
    sides = [(p, r, ring if (ring_area(ring) > 0) == (r == 0) else ring[::-1]) for p, part in enumerate(shape) for r, ring in enumerate(part) if len(ring) > 3]
    edges = np.vstack([np.hstack([ring[:-1], ring[1:]]) for *_, ring in sides]) if sides else np.zeros((0, 4))
    part, ring = (np.repeat([s[k] for s in sides], [len(s[2]) - 1 for s in sides]) for k in (0, 1))
    real = (edges[:, :2] != edges[:, 2:]).any(1)
    if not real.any():
        return True, 0.0, []
    cut, edge = cut_edges(edges[real])
    if not len(cut):
        return True, 0.0, []
    part, ring = part[real][edge], ring[real][edge]
    wrong, polygon, area = true_shape(cut, part, ring)
    return bool(wrong or len(set(zip(part.tolist(), ring.tolist()))) != sum(map(len, shape))), float(area), [[r.tolist() for r in p] for p in polygon]


def repair(layer: DataFrame, keys: Sequence[str], geom: str = "geometry") -> DataFrame:
    """(``keys``, ``faulty``, ``area``, ``coords``) for every shape with a ring.

    A ring encloses the points that a line outward leaves by crossing it an odd number of
    times; the true shape is what any part's shell encloses and its holes don't.
    ``faulty`` says that the shape as given is no valid polygon, ring direction aside.
    Pieces without area vanish; a shape of nothing else has no parts."""
    keys = list(keys)
    found = T.StructType([layer.schema[k] for k in keys] + T.StructType.fromDDL(f"faulty boolean, area double, coords {COORDS}").fields)
    types = [pa.bool_(), pa.float64(), pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, DECODED):
                b = whole.take(pa.array(range(at, min(at + DECODED, whole.num_rows))))
                rows = [put_right(shape) for shape in decode_coords(b.column("_coords"))]
                yield pa.record_batch([*b.columns[:-1], *(pa.array([r[k] for r in rows], t) for k, t in enumerate(types))], names=found.names)

    n_rings = F.aggregate(f"{geom}.coords", F.lit(0), lambda n, part: n + F.size(part))
    return layer.where(n_rings > 0).select(*keys, F.col(f"{geom}.coords").alias("_coords")).mapInArrow(run, found)
