"""Containment kernel on hand-built shapes (planar boxes, holes, notches)."""

import numpy as np
import pytest

from zonal.operators.containment import locate, edges_of, orient, relate


def ring(*xy):
    pts = np.array(xy, dtype=float)
    if not np.array_equal(pts[0], pts[-1]):
        pts = np.vstack([pts, pts[:1]])
    return pts


def box(x0, y0, x1, y1, clockwise=False):
    r = ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))
    return r[::-1].copy() if clockwise else r


def poly(*rings):
    return [list(rings)]


SQUARE = poly(box(0, 0, 10, 10))
HOLED = poly(box(0, 0, 10, 10), box(4, 4, 6, 6, clockwise=True))
NOTCHED = poly(ring((0, 0), (10, 0), (10, 10), (6, 10), (6, 4), (4, 4), (4, 10), (0, 10)))
ISLANDS = [[box(0, 0, 4, 4)], [box(6, 0, 10, 4)]]

CASES = [
    (poly(box(1, 1, 2, 2)), SQUARE, True, "strictly inside"),
    (poly(box(0, 0, 10, 10)), SQUARE, True, "equal"),
    (poly(box(0, 0, 2, 2)), SQUARE, True, "shared edges"),
    (poly(box(9, 1, 11, 2)), SQUARE, False, "straddles"),
    (poly(box(10, 0, 12, 2)), SQUARE, False, "touches from outside"),
    (poly(box(4.5, 4.5, 5.5, 5.5)), HOLED, False, "inside the hole"),
    (poly(box(4, 4, 6, 6)), HOLED, False, "equals the hole"),
    (poly(box(3, 3, 7, 7)), HOLED, False, "covers the hole"),
    (poly(box(1, 6, 9, 8)), NOTCHED, False, "spans the notch"),
    (poly(box(4, 4, 6, 10)), NOTCHED, False, "fills the notch"),
    ([[box(1, 1, 2, 2)], [box(7, 1, 8, 2)]], ISLANDS, True, "one part on each island"),
    (poly(box(1, 1, 8, 2)), ISLANDS, False, "bridges the gap"),
]


@pytest.mark.parametrize("a,b,expected,case", CASES, ids=[c[3] for c in CASES])
def test_within_cases(a, b, expected, case):
    assert relate(a, b)[0] is expected


def test_interiors_meet():
    assert relate(poly(box(9, 1, 11, 2)), SQUARE) == (False, True)
    assert relate(poly(box(10, 0, 12, 2)), SQUARE) == (False, False)
    assert relate(poly(box(4, 4, 6, 6)), HOLED) == (False, False)
    assert relate(poly(box(3, 3, 7, 7)), HOLED) == (False, True)
    # zone entirely inside the unit: boundary of the zone enters the unit
    assert relate(SQUARE, poly(box(1, 1, 2, 2))) == (False, True)


def test_densified_shared_edge():
    # unit edge lies on the zone edge but with vertices the zone lacks
    zone = poly(ring((0, 0), (10, 0), (10, 10), (0, 10)))
    unit = poly(ring((0, 0), (0.3, 0), (1 / 3, 0), (2, 0), (2, 2), (0, 2), (0, 1 / 7)))
    assert relate(unit, zone)[0] is True


def test_locate_boundary_and_holes():
    e = edges_of(HOLED[0])
    loc = locate([5, 1, 4, 10, 11, 4.5], [5, 1, 5, 3, 3, 4], e)
    assert list(loc) == [-1, 1, 0, 0, -1, 0]


def test_orient_exact_near_collinear():
    # points nearly collinear on a diagonal: float rounding must not decide
    a = (0.1, 0.1)
    b = (0.3, 0.3)
    c = (0.7, 0.7)
    assert orient(*a, *b, *c) == 0
    # 0.1 + 0.2 is not 0.3 in binary: the stored point is just off the line
    assert orient(0, 0, 1, 1, 0.1 + 0.2, 0.3) != 0
    assert orient(0, 0, 1, 1, 2, 2) == 0
    assert orient(0, 0, 1, 0, 0.5, 1e-300) == 1
