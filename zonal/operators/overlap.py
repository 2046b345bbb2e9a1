"""Areas that polygons have in common, and polygons cut along straight lines.

Polygons are lists of parts of closed ring arrays, as in
``zonal.operators.containment``.
"""

from __future__ import annotations

import numpy as np

from zonal.operators.containment import all_rings, edges_of

# Compare at most this many pairs of edges at once.
_CHUNK = 2_000_000


def ring_area(ring: np.ndarray) -> float:
    """Signed plane area of a closed ring; positive if counter-clockwise."""
    if len(ring) < 4:
        return 0.0
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def area(polygon: list) -> float:
    """Plane area of all parts, holes left out."""
    return sum(abs(ring_area(part[0])) - sum(abs(ring_area(hole)) for hole in part[1:]) for part in polygon if part)


def _crossing_places(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x of every point where an edge of ``a`` crosses one of ``b``; parallel edges have none."""
    found = [np.zeros(0)]
    step = max(1, _CHUNK // max(1, len(b)))
    for k in range(0, len(a), step):
        px, py, qx, qy = (a[k:k + step, i, None] for i in range(4))
        rx, ry, sx, sy = (b[None, :, i] for i in range(4))
        turn = (qx - px) * (sy - ry) - (qy - py) * (sx - rx)
        with np.errstate(divide="ignore", invalid="ignore"):
            on_a = ((rx - px) * (sy - ry) - (ry - py) * (sx - rx)) / turn
            on_b = ((rx - px) * (qy - py) - (ry - py) * (qx - px)) / turn
        i, j = np.nonzero((on_a > 0) & (on_a < 1) & (on_b > 0) & (on_b < 1))
        found.append(px[i, 0] + on_a[i, j] * (qx - px)[i, 0])
    return np.concatenate(found)


def _reaching(edges: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The edges whose box meets the box of ``other``."""
    low, high = np.minimum(other[:, :2], other[:, 2:]).min(0), np.maximum(other[:, :2], other[:, 2:]).max(0)
    near = (np.maximum(edges[:, :2], edges[:, 2:]) >= low) & (np.minimum(edges[:, :2], edges[:, 2:]) <= high)
    return edges[near.all(axis=1)]


def common_area(a: list, b: list) -> float:
    """Plane area that two valid polygons share.

    Vertical lines through all vertices and crossings cut the plane into strips.
    No edges cross inside a strip, so what the polygons share there has the
    strip's width times its height along the middle of the strip.
    """
    a_edges, b_edges = edges_of(all_rings(a)), edges_of(all_rings(b))
    if not len(a_edges) or not len(b_edges):
        return 0.0
    near_a, near_b = _reaching(a_edges, b_edges), _reaching(b_edges, a_edges)
    cuts = [_crossing_places(near_a, near_b), a_edges[:, 0], b_edges[:, 0]]
    low, high = max(a_edges[:, 0].min(), b_edges[:, 0].min()), min(a_edges[:, 0].max(), b_edges[:, 0].max())
    cuts = np.unique(np.clip(np.concatenate(cuts), low, high))
    if len(cuts) < 2:
        return 0.0
    middle, width = (cuts[1:] + cuts[:-1]) / 2, np.diff(cuts)
    edges = np.concatenate([a_edges, b_edges])
    of_a = np.arange(len(edges)) < len(a_edges)
    first = np.searchsorted(middle, np.minimum(edges[:, 0], edges[:, 2]))
    count = np.searchsorted(middle, np.maximum(edges[:, 0], edges[:, 2])) - first
    edge = np.repeat(np.arange(len(edges)), count)
    strip = np.arange(len(edge)) - np.repeat(np.cumsum(count) - count, count) + first[edge]
    x1, y1, x2, y2 = edges[edge].T
    height = y1 + (middle[strip] - x1) / (x2 - x1) * (y2 - y1)
    order = np.lexsort([height, strip])
    strip, height, own = strip[order], height[order], of_a[edge[order]]
    # every strip is entered and left by each polygon equally often, so parity starts afresh in each
    inside = (np.cumsum(own) % 2 == 1) & (np.cumsum(~own) % 2 == 1)
    return float((np.diff(height) * width[strip[:-1]])[inside[:-1]].sum())


def areas(a: list, b: list) -> tuple[float, float, float]:
    """(common area, area of a, area of b)."""
    return common_area(a, b), area(a), area(b)


def cut_ring(ring: np.ndarray, axis: int, at: float, keep_low: bool) -> np.ndarray:
    """The part of a closed ring on one side of the line where ``axis`` is ``at``.

    A ring that falls apart stays one ring, joined by edges along the line that
    enclose nothing."""
    side = (ring[:, axis] - at) * (1 if keep_low else -1)
    if (side <= 0).all():
        return ring
    if (side >= 0).all():
        return ring[:0]
    p, q, from_, to = ring[:-1], ring[1:], side[:-1], side[1:]
    crossed = from_ * to < 0
    share = np.where(crossed, from_ / np.where(crossed, from_ - to, 1), 0)[:, None]
    points = np.stack([p + share * (q - p), q], axis=1)
    points[crossed, 0, axis] = at
    out = points[np.column_stack([crossed, to <= 0])]
    return np.concatenate([out, out[:1]])


def cut(polygon: list, axis: int, at: float, keep_low: bool) -> list:
    """The part of a polygon on one side of a line along an axis."""
    parts = [[cut_ring(ring, axis, at, keep_low) for ring in part] for part in polygon]
    return [[ring for ring in part if len(ring) > 3] for part in parts if part and len(part[0]) > 3]
