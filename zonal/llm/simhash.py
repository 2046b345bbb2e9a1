"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits.  Fingerprints that differ in few bits agree wholly on
some of the parts they can be cut into, so they are dealt into shards by those
parts, and one BK-tree per shard finds the close ones: a node's children are
keyed by their Hamming distance to it, and a search follows only the edges
within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.llm.components import connected_components
from zonal.session import cut_lineage, run_dir

SEED = 42


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, A-Z taken as a-z, as a signed 64-bit integer.

    A text of fewer words is one shingle; a text without words, or null, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(g) for g in zip(*(words[i:] for i in range(shingle)))] or [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    total = np.zeros(64, dtype=np.int64)
    for at in range(0, len(grams), 65536):
        hashes = np.array([digest(g, SEED) for g in grams[at:at + 65536]], dtype=">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * total > len(grams))
    return int(bits.view(">i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(``doc``, ``fp``) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [text_fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(marks, pa.int64())], names=["doc", "fp"])

    return docs.select(docs[key].cast("long").alias("doc"), docs[text]).mapInArrow(run, "doc long, fp long")


class BkForest:
    """One BK-tree for each group of distinct fingerprints, in flat arrays.

    ``group`` must be sorted.  All trees grow a level at a time, and searches
    for many fingerprints descend together.
    """

    def __init__(self, group: np.ndarray, fp: np.ndarray):
        self.fp = fp
        n = len(fp)
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if n else np.zeros(0, np.int64)
        self.root = np.repeat(first, np.diff(np.r_[first, n]))
        at = self.root.copy()
        edge = np.full(n, -1, dtype=np.int64)
        open_ = np.flatnonzero(np.arange(n) != self.root)
        while len(open_):
            keys = at[open_] * 65 + np.bitwise_count(fp[open_] ^ fp[at[open_]])
            seen, pick, place = np.unique(keys, return_index=True, return_inverse=True)
            child = open_[pick]
            edge[child] = seen
            at[open_] = child[place]
            open_ = np.delete(open_, pick)
        self.child = np.argsort(edge, kind="stable")
        self.edge = edge[self.child]

    def close_pairs(self, radius: int, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs within ``radius`` bits, each at least once, ``block`` searches at a time."""
        for start in range(0, len(self.fp), block):
            query = np.arange(start, min(start + block, len(self.fp)))
            node = self.root[query]
            while len(query):
                apart = np.bitwise_count(self.fp[query] ^ self.fp[node]).astype(np.int64)
                hit = (apart <= radius) & (query != node)
                if hit.any():
                    yield query[hit], node[hit]
                low = np.searchsorted(self.edge, node * 65 + np.maximum(apart - radius, 1))
                count = np.searchsorted(self.edge, node * 65 + np.minimum(apart + radius, 64), "right") - low
                query = np.repeat(query, count)
                node = self.child[np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())]


def _lowest_linked(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest index that each of ``n`` items reaches over ``pairs``."""
    label = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label != label[label]).any():
                label = label[label]
    return label


def _shard_links(radius: int, block_pairs: int = 2_000_000):
    """Links within shards; rows come sorted by shard, and a shard never spans two calls."""

    def links(part: pa.Table) -> pa.RecordBatch:
        shard = np.column_stack([part.column(c).to_numpy() for c in ("mask", "value", "cell")])
        fp = part.column("fp").to_numpy().view(np.uint64)
        rep = part.column("rep").to_numpy()
        group = np.cumsum(np.r_[0, (shard[1:] != shard[:-1]).any(axis=1)])
        largest = np.bincount(group).max()
        label = _lowest_linked(len(fp), BkForest(group, fp).close_pairs(radius, max(1, block_pairs // largest)))
        moved = label != np.arange(len(fp))
        return pa.record_batch([pa.array(rep[moved]), pa.array(rep[label[moved]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            last = [held.column(c)[-1].as_py() for c in ("mask", "value", "cell")]
            same = np.logical_and.reduce([held.column(c).to_numpy() == v for c, v in zip(("mask", "value", "cell"), last)])
            whole = int(np.argmax(same))
            if whole:
                yield links(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield links(held)

    return run


def close_links(marks: DataFrame, radius: int = 3, parts: int = 5, max_tree: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all of ``marks`` (``fp`` distinct, ``rep``) within ``radius`` bits.

    Fingerprints at most ``radius`` bits apart agree on ``parts - radius`` of
    ``parts`` bit ranges, so every such choice of ranges makes one set of shards.
    A shard beyond ``max_tree`` fingerprints is cut into pieces, and a tree is
    built for every two pieces, so no task holds more than two of them.  Within a
    shard, fingerprints that hang together get one link each, not one per pair.
    """
    cuts = [64 * i // parts for i in range(parts + 1)]
    ranges = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(c) for c in combinations(ranges, parts - radius)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = marks.select("fp", "rep", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask", "bits"))
    dealt = dealt.select("fp", "rep", "mask", F.col("bits").bitwiseAND(F.col("fp")).alias("value"))
    large = dealt.groupBy("mask", "value").count().where(F.col("count") > max_tree).select(
        "mask", "value", F.ceil(F.col("count") / max_tree).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("fp"), F.col("pieces")).cast("int")
    other = F.explode(F.when(F.col("pieces").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("pieces") - 1),
        lambda k: F.least(piece, k) * F.col("pieces") + F.greatest(piece, k))))
    cells = dealt.join(large, ["mask", "value"], "left").select("mask", "value", other.alias("cell"), "fp", "rep")
    ready = cells.repartition("mask", "value", "cell").sortWithinPartitions("mask", "value", "cell")
    return ready.mapInArrow(_shard_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """(``key``, ``fingerprint``, ``component_id``) for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest key that
    can be reached over fingerprints at most ``radius`` bits apart, the row's own
    included.  Texts without words share one fingerprint.  Rows with a null key
    link nothing themselves but get the component of their fingerprint.
    """
    marks = cut_lineage(fingerprints(docs, key, text, shingle))
    distinct = cut_lineage(marks.groupBy("fp").agg(F.min("doc").alias("rep")))
    found = connected_components(close_links(distinct.where("rep is not null"), radius))
    groups = distinct.join(found, distinct["rep"] == found["node"], "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id"))
    return marks.join(groups, "fp").select(
        F.col("doc").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one whose key is the smallest.

    Rows count one by one, whether or not their keys repeat; of rows with the same
    key one stays, and a null key comes last.  The rows are written with ids of
    their own first, so that every later step sees the same ids.
    """
    row = "row" + "_" * max(map(len, docs.columns))
    path = f"{run_dir(docs.sparkSession, 'near-duplicates')}/rows"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    groups = near_duplicates(rows, row, text, shingle, radius).select(row, "component_id")
    ranked = groups.join(rows.select(row, F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), row).alias("rank")), row)
    first = ranked.groupBy("component_id").agg(F.min("rank").alias("rank")).select(F.col("rank")[row].alias(row))
    gone = groups.select(row).join(first, row, "left_anti")
    return rows.join(gone, row, "left_anti").select(*docs.columns)
