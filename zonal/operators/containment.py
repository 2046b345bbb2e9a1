"""Planar polygon predicates on numpy arrays.

A geometry here is a list of parts; a part is a list of closed rings, each an
``(n, 2)`` float array; the first ring of a part is its shell, later rings are
holes.  This module has no Spark dependency: the spatial join ships candidate
pairs to it in Arrow batches (see ``zonal.operators.spatial``).

Predicates follow the closed-set semantics used by the rollup:

* ``within(a, b)``: no point of ``a`` is outside ``b`` and their interiors
  meet.  Shared borders count as inside, holes of ``b`` as outside, and every
  part of a multi-part ``a`` must be inside.
* ``interiors_meet(a, b)``.
* ``locate(points, b)``: -1 outside, 0 on the boundary, 1 inside.

Method: for valid polygons, ``a`` lies within ``b`` exactly when the boundary
of ``b`` never enters the interior of ``a`` and one interior point of each part
of ``a`` lies in ``b``.  The boundary of ``b`` enters where one of its edges
crosses an edge of ``a``; without crossings, its edges are cut only at vertices
of ``a`` exactly on them, pieces along edges of ``a`` are shared border, and the
midpoints of the others decide.  Orientation signs are computed in floating point
with a forward error bound; only signs the bound cannot certify are
recomputed exactly with rationals, so coordinates are compared exactly as
stored.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

_EPS = np.finfo(np.float64).eps / 2
# Bound on the rounding error of the floating-point orientation determinant,
# relative to |detleft| + |detright| (Shewchuk 1997, orient2d stage A).
_ORIENT_BOUND = (3.0 + 16.0 * _EPS) * _EPS

# Work on at most this many point-edge combinations at once.
_CHUNK = 2_000_000


def _exact_orient(ax, ay, bx, by, cx, cy) -> int:
    ax, ay, bx, by, cx, cy = (Fraction(float(v)) for v in (ax, ay, bx, by, cx, cy))
    d = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return (d > 0) - (d < 0)


def orient(ax, ay, bx, by, cx, cy) -> np.ndarray:
    """Sign of the turn a -> b -> c: 1 left, -1 right, 0 collinear (exact)."""
    left = (bx - ax) * (cy - ay)
    right = (by - ay) * (cx - ax)
    det = np.asarray(left - right, dtype=np.float64)
    sign = np.atleast_1d(np.sign(det).astype(np.int8))
    bound = _ORIENT_BOUND * (np.abs(left) + np.abs(right))
    unsure = np.atleast_1d((np.abs(det) <= bound) & np.logical_not((left == 0) & (right == 0)))
    if unsure.any():
        flat = [
            np.atleast_1d(v)
            for v in np.broadcast_arrays(*(np.asarray(v, dtype=np.float64) for v in (ax, ay, bx, by, cx, cy)))
        ]
        for idx in zip(*np.nonzero(unsure)):
            sign[idx] = _exact_orient(*(v[idx] for v in flat))
    return sign.reshape(det.shape)


def edges_of(rings) -> np.ndarray:
    """(m, 4) array of ring edges x1, y1, x2, y2 (rings are closed)."""
    parts = []
    for r in rings:
        if len(r) >= 2:
            parts.append(np.hstack([r[:-1], r[1:]]))
    if not parts:
        return np.zeros((0, 4))
    return np.vstack(parts)


def all_rings(geom):
    return [r for part in geom for r in part]


def bounds(geom):
    pts = [r for r in all_rings(geom) if len(r)]
    if not pts:
        return None
    v = np.vstack(pts)
    return v[:, 0].min(), v[:, 1].min(), v[:, 0].max(), v[:, 1].max()


def locate(px, py, edges: np.ndarray) -> np.ndarray:
    """Location of points against the region bounded by ``edges`` (even-odd
    over all rings): -1 outside, 0 on the boundary, 1 inside."""
    px = np.atleast_1d(np.asarray(px, dtype=np.float64))
    py = np.atleast_1d(np.asarray(py, dtype=np.float64))
    out = np.full(px.shape[0], -1, dtype=np.int8)
    if edges.shape[0] == 0 or px.shape[0] == 0:
        return out
    # edges whose y-span misses every point can neither be crossed by a
    # point's ray nor carry a point on them
    lo, hi = py.min(), py.max()
    edges = edges[(np.maximum(edges[:, 1], edges[:, 3]) >= lo) & (np.minimum(edges[:, 1], edges[:, 3]) <= hi)]
    if edges.shape[0] == 0:
        return out
    step = max(1, _CHUNK // max(1, edges.shape[0]))
    x1, y1, x2, y2 = (edges[:, i][None, :] for i in range(4))
    for s in range(0, px.shape[0], step):
        qx = px[s : s + step, None]
        qy = py[s : s + step, None]
        o = orient(x1, y1, x2, y2, qx, qy)
        on = (
            (o == 0)
            & (qx >= np.minimum(x1, x2))
            & (qx <= np.maximum(x1, x2))
            & (qy >= np.minimum(y1, y2))
            & (qy <= np.maximum(y1, y2))
        )
        up = (y1 <= qy) & (qy < y2) & (o > 0)
        down = (y2 <= qy) & (qy < y1) & (o < 0)
        crossings = np.count_nonzero(up | down, axis=1)
        res = np.where(crossings % 2 == 1, 1, -1).astype(np.int8)
        res[on.any(axis=1)] = 0
        out[s : s + step] = res
    return out


def interior_point(part):
    """A point strictly inside one part (shell minus its holes), or None for a
    degenerate part.  Scans a horizontal line halfway between two distinct
    vertex heights, so the line meets no vertex, and returns the middle of the
    widest inside interval."""
    rings = [r for r in part if len(r) >= 4]
    if not rings:
        return None
    ys = np.unique(np.concatenate([r[:, 1] for r in rings]))
    if ys.shape[0] < 2:
        return None
    gaps = np.diff(ys)
    k = int(np.argmax(gaps))
    y = (ys[k] + ys[k + 1]) / 2.0
    e = edges_of(rings)
    y1, y2 = e[:, 1], e[:, 3]
    hit = (np.minimum(y1, y2) < y) & (np.maximum(y1, y2) > y)
    if not hit.any():
        return None
    x1, x2 = e[hit, 0], e[hit, 2]
    t = (y - y1[hit]) / (y2[hit] - y1[hit])
    xs = np.sort(x1 + t * (x2 - x1))
    if xs.shape[0] < 2:
        return None
    starts, ends = xs[0::2], xs[1::2]
    n = min(starts.shape[0], ends.shape[0])
    widths = ends[:n] - starts[:n]
    j = int(np.argmax(widths))
    if widths[j] <= 0:
        return None
    return ((starts[j] + ends[j]) / 2.0, y)


def _crosses(p, q, r, s, o_r, o_s) -> bool:
    """True when some edge p-q and some edge r-s cross at a point inside both."""
    i, j = np.nonzero(o_r * o_s < 0)
    if len(i) == 0:
        return False
    rs = r[0][0, j], r[1][0, j], s[0][0, j], s[1][0, j]
    return bool((orient(*rs, p[0][i, 0], p[1][i, 0]) * orient(*rs, q[0][i, 0], q[1][i, 0]) < 0).any())


def _free_pieces(b_edges: np.ndarray, a_edges: np.ndarray) -> np.ndarray | None:
    """Cut the edges of b at the vertices of a that lie exactly on them and
    return, as (x1, y1, x2, y2), the pieces that do not run along an edge of a.
    None when an edge of b crosses an edge of a."""
    p, q = (b_edges[:, 0:1], b_edges[:, 1:2]), (b_edges[:, 2:3], b_edges[:, 3:4])
    r, s = (a_edges[None, :, 0], a_edges[None, :, 1]), (a_edges[None, :, 2], a_edges[None, :, 3])
    o_r, o_s = orient(*p, *q, *r), orient(*p, *q, *s)
    if _crosses(p, q, r, s, o_r, o_s):
        return None
    # position along an edge of b: its longer axis, turned to grow from start to end
    flat = np.abs(q[0] - p[0]) >= np.abs(q[1] - p[1])
    turn = np.where(np.where(flat, q[0] - p[0], q[1] - p[1]) < 0, -1.0, 1.0)

    def along(point):
        return np.where(flat, point[0], point[1]) * turn

    start, end, at_r, at_s = along(p), along(q), along(r), along(s)
    edge, vertex = np.nonzero((o_r == 0) & (at_r > start) & (at_r < end))
    n = np.arange(len(b_edges))
    edges = np.concatenate([n, n, edge])
    places = np.concatenate([start[:, 0], end[:, 0], at_r[edge, vertex]])
    x = np.concatenate([b_edges[:, 0], b_edges[:, 2], a_edges[vertex, 0]])
    y = np.concatenate([b_edges[:, 1], b_edges[:, 3], a_edges[vertex, 1]])
    steps, rank = np.unique(places, return_inverse=True)
    keys, first = np.unique(edges * (len(steps) + 1) + rank, return_index=True)
    piece = np.flatnonzero(edges[first][1:] == edges[first][:-1])
    # edges of a on the line of an edge of b cover the pieces between their ends
    line, other = np.nonzero((o_r == 0) & (o_s == 0))
    low = np.maximum(np.minimum(at_r[line, other], at_s[line, other]), start[line, 0])
    high = np.minimum(np.maximum(at_r[line, other], at_s[line, other]), end[line, 0])
    real = low < high
    line, low, high = line[real] * (len(steps) + 1), low[real], high[real]
    covered = np.zeros(len(piece) + 1, dtype=np.int64)
    np.add.at(covered, np.searchsorted(keys[piece], line + np.searchsorted(steps, low)), 1)
    np.add.at(covered, np.searchsorted(keys[piece + 1], line + np.searchsorted(steps, high), "right"), -1)
    piece = piece[np.cumsum(covered)[:-1] == 0]
    a, b = first[piece], first[piece + 1]
    return np.column_stack([x[a], y[a], x[b], y[b]])


def _midpoint_inside(piece: np.ndarray, edges: np.ndarray) -> bool:
    """Exact even-odd test of a piece's midpoint, which must not lie on ``edges``."""
    x1, y1, x2, y2 = (Fraction(float(v)) for v in piece)
    px, py = (x1 + x2) / 2, (y1 + y2) / 2
    inside = False
    for edge in edges:
        ax, ay, bx, by = (Fraction(float(v)) for v in edge)
        if (ay <= py) != (by <= py):
            left = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
            inside ^= (left > 0) == (by > ay)
    return inside


def _any_midpoint_inside(pieces: np.ndarray, edges: np.ndarray) -> bool:
    """True when the midpoint of some piece lies inside the region of ``edges``.

    Midpoints are rounded; wherever that could change the answer, the test is
    repeated in rationals."""
    step = max(1, _CHUNK // max(1, len(edges)))
    ax, ay, bx, by = (edges[:, i][None, :] for i in range(4))
    for k in range(0, len(pieces), step):
        part = pieces[k : k + step]
        px, py = (part[:, 0:1] + part[:, 2:3]) / 2, (part[:, 1:2] + part[:, 3:4]) / 2
        off_x = np.where(part[:, 0:1] == part[:, 2:3], 0.0, 8 * _EPS * np.abs(px))
        off_y = np.where(part[:, 1:2] == part[:, 3:4], 0.0, 8 * _EPS * np.abs(py))
        left, right = (bx - ax) * (py - ay), (by - ay) * (px - ax)
        det = left - right
        spans = (ay <= py) != (by <= py)
        reach = (np.minimum(ay, by) <= py + off_y) & (np.maximum(ay, by) >= py - off_y)
        slack = 2 * _ORIENT_BOUND * (np.abs(left) + np.abs(right)) + 2 * (off_x * np.abs(by - ay) + off_y * np.abs(bx - ax))
        level = (off_y > 0) & ((np.abs(py - ay) <= off_y) | (np.abs(py - by) <= off_y))
        unsure = (reach & (level | (spans & (np.abs(det) <= slack)))).any(axis=1)
        inside = np.count_nonzero(spans & ((det > 0) == (by > ay)), axis=1) % 2 == 1
        if inside[~unsure].any():
            return True
        for i in np.flatnonzero(unsure):
            if _midpoint_inside(part[i], edges[reach[i]]):
                return True
    return False


def boundary_enters(b_edges: np.ndarray, a_edges: np.ndarray, a_box) -> bool:
    """True when some point of b's boundary lies in a's interior."""
    if b_edges.shape[0] == 0 or a_edges.shape[0] == 0:
        return False
    xmin, ymin, xmax, ymax = a_box
    near = (
        (np.maximum(b_edges[:, 0], b_edges[:, 2]) >= xmin)
        & (np.minimum(b_edges[:, 0], b_edges[:, 2]) <= xmax)
        & (np.maximum(b_edges[:, 1], b_edges[:, 3]) >= ymin)
        & (np.minimum(b_edges[:, 1], b_edges[:, 3]) <= ymax)
    )
    cand = b_edges[near]
    if cand.shape[0] == 0:
        return False
    # keep a's edges that can touch the candidate edges at all
    cx0, cy0 = np.minimum(cand[:, 0], cand[:, 2]).min(), np.minimum(cand[:, 1], cand[:, 3]).min()
    cx1, cy1 = np.maximum(cand[:, 0], cand[:, 2]).max(), np.maximum(cand[:, 1], cand[:, 3]).max()
    a_near = a_edges[
        (np.maximum(a_edges[:, 0], a_edges[:, 2]) >= cx0)
        & (np.minimum(a_edges[:, 0], a_edges[:, 2]) <= cx1)
        & (np.maximum(a_edges[:, 1], a_edges[:, 3]) >= cy0)
        & (np.minimum(a_edges[:, 1], a_edges[:, 3]) <= cy1)
    ]
    free = []
    step = max(1, _CHUNK // max(1, a_near.shape[0]))
    for s in range(0, cand.shape[0], step):
        pieces = _free_pieces(cand[s : s + step], a_near) if len(a_near) else cand[s : s + step]
        if pieces is None:
            return True
        free.append(pieces)
    return _any_midpoint_inside(np.concatenate(free), a_edges)


def relate(a, b) -> tuple[bool, bool]:
    """(within(a, b), interiors_meet(a, b)) for geometries as nested arrays."""
    a_rings = all_rings(a)
    b_rings = all_rings(b)
    a_box = bounds(a)
    if a_box is None or bounds(b) is None:
        return False, False
    a_edges = edges_of(a_rings)
    b_edges = edges_of(b_rings)
    if a_edges.shape[0] == 0 or b_edges.shape[0] == 0:
        return False, False
    enters = boundary_enters(b_edges, a_edges, a_box)
    points = [interior_point(p) for p in a]
    points = [p for p in points if p is not None]
    if not points:
        return False, enters
    loc = locate([p[0] for p in points], [p[1] for p in points], b_edges)
    inside = loc >= 0
    within = (not enters) and bool(inside.all()) and len(points) == len([p for p in a if len(p)])
    meets = enters or bool((loc == 1).any())
    return within, meets


def boundaries_intersect(a_edges: np.ndarray, b_edges: np.ndarray) -> bool:
    """True when some edge of a and some edge of b share a point (closed
    segments: crossings, touches and collinear overlaps all count)."""
    if a_edges.shape[0] == 0 or b_edges.shape[0] == 0:
        return False
    # keep only edges of each side that reach the other side's box
    bx0, by0 = np.minimum(b_edges[:, 0], b_edges[:, 2]).min(), np.minimum(b_edges[:, 1], b_edges[:, 3]).min()
    bx1, by1 = np.maximum(b_edges[:, 0], b_edges[:, 2]).max(), np.maximum(b_edges[:, 1], b_edges[:, 3]).max()
    a = a_edges[
        (np.maximum(a_edges[:, 0], a_edges[:, 2]) >= bx0) & (np.minimum(a_edges[:, 0], a_edges[:, 2]) <= bx1)
        & (np.maximum(a_edges[:, 1], a_edges[:, 3]) >= by0) & (np.minimum(a_edges[:, 1], a_edges[:, 3]) <= by1)
    ]
    if a.shape[0] == 0:
        return False
    px, py, qx, qy = (a[:, i][:, None] for i in range(4))
    rx, ry, sx, sy = (b_edges[:, i][None, :] for i in range(4))
    boxes = (
        (np.maximum(px, qx) >= np.minimum(rx, sx)) & (np.maximum(rx, sx) >= np.minimum(px, qx))
        & (np.maximum(py, qy) >= np.minimum(ry, sy)) & (np.maximum(ry, sy) >= np.minimum(py, qy))
    )
    if not boxes.any():
        return False
    d1 = orient(px, py, qx, qy, rx, ry)
    d2 = orient(px, py, qx, qy, sx, sy)
    d3 = orient(rx, ry, sx, sy, px, py)
    d4 = orient(rx, ry, sx, sy, qx, qy)
    proper = (d1 * d2 <= 0) & (d3 * d4 <= 0)
    # all four collinear: the box overlap already decides
    return bool((boxes & proper).any())


def intersects(a, b) -> bool:
    """Closed sets meet: interiors meet or boundaries share a point."""
    a_edges, b_edges = edges_of(all_rings(a)), edges_of(all_rings(b))
    if boundaries_intersect(a_edges, b_edges):
        return True
    return relate(a, b)[1]
