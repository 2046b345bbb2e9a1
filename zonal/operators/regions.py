"""Regions of like areas: a least spanning tree over neighbours, cut into pieces of a least size.

The tree grows from all areas at once: every piece that is still too small joins
the neighbour it differs from least.  That takes few rounds, as pieces at least double.
Pieces that are large enough are then cut apart, each by itself, wherever both sides
stay large enough.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.session import cut_lineage


def _roots(ways: DataFrame) -> DataFrame:
    """(``piece``, ``root``) where following ``up`` from each ``piece`` ends; two pieces that lead to each other end at the smaller."""
    back = ways.select(F.col("piece").alias("up"), F.col("up").alias("then"))
    ends = F.when((F.col("then") == F.col("piece")) & (F.col("piece") < F.col("up")), F.col("piece")).otherwise(F.col("up"))
    ways = cut_lineage(ways.join(back, "up").select("piece", ends.alias("up")))
    while True:
        on = ways.select(F.col("piece").alias("up"), F.col("up").alias("then"))
        further = cut_lineage(ways.join(on, "up").select("piece", F.col("then").alias("up"), (F.col("then") != F.col("up")).alias("moved")))
        if further.where("moved").isEmpty():
            return ways.withColumnRenamed("up", "root")
        ways = further.drop("moved")


def cut_tree(ids: list[str], edges: list[tuple[str, str]], least: int) -> dict[str, str]:
    """Each area's region, named by its smallest member, after cutting the tree of ``edges``.

    Every region has ``least`` areas or more, unless the tree has fewer, and none can
    be cut again without leaving less on one side."""
    near: dict[str, list[str]] = {i: [] for i in ids}
    for a, b in edges:
        near[a].append(b)
        near[b].append(a)
    top = min(ids)
    up, order = {top: top}, [top]
    for i in order:
        for j in sorted(near[i]):
            if j not in up:
                up[j] = i
                order.append(j)
    size, cut = dict.fromkeys(ids, 1), {}
    for i in reversed(order[1:]):
        if size[i] >= least:
            cut[i] = True
        else:
            size[up[i]] += size[i]
    if size[top] < least and cut:  # too few are left at the top: they join a region below them
        del cut[next(i for i in reversed(cut) if _top_of(up[i], up, cut, top) == top)]
    return _named({i: _top_of(i, up, cut, top) for i in order})


def _top_of(i: str, up: dict[str, str], cut: dict[str, bool], top: str) -> str:
    while i != top and i not in cut:
        i = up[i]
    return i


def _named(tops: dict[str, str]) -> dict[str, str]:
    smallest: dict[str, str] = {}
    for i, t in tops.items():
        smallest[t] = min(i, smallest.get(t, i))
    return {i: smallest[t] for i, t in tops.items()}


def draw_regions(areas: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """(``id``, ``region``) for every ``id`` of ``areas``; a region bears its smallest id.

    ``pairs`` (``id``, ``neighbour``, ``difference``) holds each pair in both orders.  Equal differences
    go by the pair's smaller id, then its larger.  A task cuts one piece of the tree, of which it holds ids only."""
    pairs = cut_lineage(pairs.select("id", "neighbour", F.struct("difference", F.least("id", "neighbour").alias("low"), F.greatest("id", "neighbour").alias("high")).alias("cost")))
    pieces = cut_lineage(areas.select("id", F.col("id").alias("piece")))
    tree = None
    while True:
        small = pieces.groupBy("piece").count().where(F.col("count") < least).select("piece")
        ends = pairs.join(pieces.join(small, "piece"), "id").join(pieces.select(F.col("id").alias("neighbour"), F.col("piece").alias("up")), "neighbour").where("piece != up")
        joins = cut_lineage(ends.groupBy("piece").agg(F.min(F.struct("cost", "up")).alias("j")).select("piece", "j.up", "j.cost.low", "j.cost.high"))
        if joins.isEmpty():
            break
        tree = joins.select("low", "high") if tree is None else tree.union(joins.select("low", "high"))
        ways = pieces.select("piece").distinct().join(joins.select("piece", "up"), "piece", "left").withColumn("up", F.coalesce("up", "piece"))
        pieces = cut_lineage(pieces.join(_roots(cut_lineage(ways)), "piece").select("id", F.col("root").alias("piece")))
    alone = pieces.select("piece", "id", F.lit(None).cast("string").alias("to"))
    rows = alone if tree is None else alone.union(tree.distinct().join(pieces, tree["low"] == pieces["id"]).select("piece", "low", "high"))

    def cut(group: pd.DataFrame) -> pd.DataFrame:
        edge = group["to"].notna()
        found = cut_tree(group.loc[~edge, "id"].tolist(), list(zip(group.loc[edge, "id"], group.loc[edge, "to"])), least)
        return pd.DataFrame({"id": list(found), "region": list(found.values())})

    return rows.groupBy("piece").applyInPandas(cut, "id string, region string")
