"""The source mix: targets worked out one by one, and what the mix takes of them (made-up documents)."""

from __future__ import annotations

import random
import re

import pytest

from zonal.llm.source_mix import mix

SCHEMA = "doc_id long, text string, source string, size string, hash string"


def _targets(totals, weights, share, most):
    """Hand out the budget by weight, stop at what a source may give, share the rest again."""
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, share * sum(totals.values())
    while True:
        free = [s for s in names if s not in full]
        part = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        over = [s for s in free if part[s] > most * totals[s]]
        if not over:
            return {**full, **part}
        for s in over:
            full[s] = most * totals[s]
            left -= full[s]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    lengths = [0, 1, 2, 3, 5, 10, 40, 200, 900]
    out = [(i, "w " * pick.choice(lengths), pick.choice(["a", "b", "b", "b", "b", "c", "d", None, "É"]), "clash", "clash") for i in range(900)]
    return out + out[:9] + [(None, "no id at all", "a", "", ""), (5000, None, "a", "", ""), (5001, " ", "tiny", "", "")]


def test_mix_meets_its_targets(spark, rows):
    found = mix(spark.createDataFrame(rows, SCHEMA).repartition(3), (5, 2, 1), 1.5)
    docs = {(r[0], r[2]): r[1] for r in rows}
    assert sorted(r["size"] for r in found.collect()) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows)
    source_of = {r[0]: r[2] for r in rows}
    totals, taken, targets = {}, {}, {}
    for r in found.collect():
        s = source_of[r["doc_id"]]
        totals[s] = totals.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["taken"]
        targets[s] = r["target"]
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 2 and (r["doc_id"], s) in docs
    assert targets == pytest.approx(_targets(totals, (5, 2, 1), 1.5, 2))
    assert all(abs(taken[s] - targets[s]) <= max(2, 0.01 * targets[s]) for s in targets)
    again = mix(spark.createDataFrame(rows[::-1], SCHEMA).repartition(7), (5, 2, 1), 1.5)
    assert sorted(map(str, again.collect())) == sorted(map(str, found.collect()))


def test_single_document_and_none(spark):
    one = mix(spark.createDataFrame([(1, "a b c", "s", "", "")], SCHEMA), (1,), 0.9).first()
    assert (one["target"], one["taken"]) == (pytest.approx(2.7), 3)
    assert mix(spark.createDataFrame([], SCHEMA), (5, 2, 1), 1.5).count() == 0


def test_impossible_share_is_refused(spark, rows):
    with pytest.raises(ValueError):
        mix(spark.createDataFrame(rows, SCHEMA), (1,), 3.0, most=2.0)
