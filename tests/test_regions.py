"""Regions drawn from areas, checked against a spanning tree built edge by edge (made-up grid)."""

from __future__ import annotations

import random

from zonal.operators.regions import draw_regions


def _tree(ids, pairs):
    """The pairs that connect all connectable areas with the least total difference."""
    group, tree = {i: i for i in ids}, []

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for _, a, b in sorted((d, a, b) for (a, b), d in pairs.items()):
        if top(a) != top(b):
            group[top(a)] = top(b)
            tree.append((a, b))
    return tree


def _reach(start, edges):
    found, edge_list = {start}, list(edges)
    while more := {b if a in found else a for a, b in edge_list if (a in found) != (b in found)}:
        found |= more
    return found


def _check(ids, pairs, regions, least=5):
    tree = _tree(ids, pairs)
    assert set(regions) == set(ids)
    for name in set(regions.values()):
        own = {i for i in ids if regions[i] == name}
        inner = [e for e in tree if set(e) <= own]
        assert name == min(own) and _reach(name, inner) == own  # connected by the tree alone
        assert len(own) >= least or _reach(name, tree) == own
        for e in inner:
            side = len(_reach(e[0], [f for f in inner if f != e]))
            assert min(side, len(own) - side) < least


def test_regions_are_pieces_of_the_tree(spark):
    for seed in (1, 2):
        pick = random.Random(seed)
        ids = [f"{i:02}{j:02}" for i in range(12) for j in range(12)] + ["9001", "9002", "9003", "9100"]
        pairs = {(f"{i:02}{j:02}", f"{k:02}{m:02}"): float(pick.choice([0, 0, 1, 2, 3, pick.random()]))
                 for i in range(12) for j in range(12) for k, m in ((i + 1, j), (i, j + 1)) if k < 12 and m < 12 and 6 not in (i, k)}
        pairs |= {("9001", "9002"): 4.0, ("9002", "9003"): 0.0}
        rows = [(x, y, d) for (a, b), d in pairs.items() for x, y in ((a, b), (b, a))]
        got = draw_regions(spark.createDataFrame([(i,) for i in ids], "id string"), spark.createDataFrame(rows, "id string, neighbour string, difference double"), 5)
        _check(ids, pairs, {r["id"]: r["region"] for r in got.collect()})
