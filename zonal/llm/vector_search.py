"""Nearest neighbours from randomly rotated one-bit codes.

A vector is centred, rotated at random and kept as one sign bit per dimension
with two scalars.  Bits and scalars give an estimate of every distance and a bound
on its error; only vectors that the bounds cannot rule out are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonal.session import cut_lineage


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


class OneBitCodes:
    """Codes of many vectors around a common centre; ``spread`` sets how sure the error bounds are."""

    def __init__(self, vectors: np.ndarray, centre: np.ndarray, spread: float = 3.0):
        self.size = vectors.shape[1]
        self.centre, self.turn, self.spread = centre, rotation(self.size), spread
        turned = (vectors - centre) @ self.turn
        self.length = np.linalg.norm(turned, axis=1)
        # how well the signs point along the vector: 1 would be exact
        self.fit = np.abs(turned).sum(axis=1) / np.sqrt(self.size) / np.maximum(self.length, 1e-300)
        self.fit[self.length == 0] = 1.0
        self.bits = np.packbits(turned > 0, axis=1).T.copy()

    def squared_distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimates for one query, and how far off they may be."""
        turned = (query - self.centre) @ self.turn
        far = np.linalg.norm(turned)
        padded = np.zeros(len(self.bits) * 8)
        padded[:self.size] = turned
        signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
        sums = padded.reshape(-1, 8) @ signs.T  # for every byte of a code, its part of the product
        product = sum(part.take(codes) for part, codes in zip(sums, self.bits)) / np.sqrt(self.size)
        error = self.spread * far * np.sqrt(np.maximum(1 - self.fit ** 2, 0)) / self.fit / np.sqrt(max(self.size - 1, 1))
        return self.length ** 2 + far ** 2 - 2 * self.length * product / self.fit, 2 * self.length * error


def nearest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, centre: np.ndarray,
            k: int) -> list[tuple[int, int, float]]:
    """(query, vector, distance) of the ``k`` nearest vectors, ties to the smaller id."""
    codes = OneBitCodes(vectors, centre)
    found = []
    for query, query_id in zip(queries, query_ids):
        estimate, error = codes.squared_distances(query)
        other = ids != query_id
        upper = np.where(other, estimate + error, np.inf)
        bound = np.partition(upper, k - 1)[k - 1] if len(upper) > k else np.inf
        near = np.flatnonzero(other & (estimate - error <= bound))
        apart = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        for i in np.lexsort((ids[near], apart))[:k]:
            found.append((int(query_id), int(ids[near[i]]), float(apart[i])))
    return found


def _matrix(table: pa.Table) -> np.ndarray:
    lists = table.column("v").combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)


def search(base: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", k: int = 10,
           block: int = 50_000) -> DataFrame:
    """(``query``, ``rank``, ``key``, ``score``): the ``k`` nearest other vectors of every query.

    ``is_query`` is a condition on ``base`` that selects the queries; all vectors
    of the same length are candidates.  Queries and vectors are dealt into blocks
    of about ``block`` rows and every pair of blocks is one task, so memory stays
    bounded.  Null vectors, zero vectors and those with null or non-finite
    components take no part; repeated rows count once.
    """
    v = F.col("v")
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = base.select(base[key].cast("long").alias("id"), base[vector].cast("array<double>").alias("v"),
                       F.coalesce(F.expr(is_query), F.lit(False)).alias("q"))
    rows = cut_lineage(rows.where("id is not null").where(usable).dropDuplicates(["id"]).withColumn("size", F.size("v")))
    sizes = {r["size"]: r for r in rows.groupBy("size").agg(F.count("*").alias("n"), F.count_if("q").alias("m")).collect()}
    centres = {size: np.zeros(size) for size in sizes}
    for r in rows.select("size", F.posexplode("v")).groupBy("size", "pos").agg(F.avg("col").alias("mean")).collect():
        centres[r["size"]][r["pos"]] = r["mean"]
    blocks = max([-(-r["n"] // block) for r in sizes.values()], default=1)
    query_blocks = max([1, *(-(-r["m"] // block) for r in sizes.values())])
    shared = base.sparkSession.sparkContext.broadcast(centres)

    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = nearest(_matrix(left), left.column("id").to_numpy(), _matrix(right), right.column("id").to_numpy(),
                            shared.value[key[0].as_py()], k)
        query, other, score = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(query, pa.int64()), pa.array(other, pa.int64()), pa.array(score, pa.float64())],
                        names=["query", "other", "score"])

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    left = rows.select("size", dealt(blocks).alias("a"), every(query_blocks).alias("b"), "id", "v")
    right = rows.where("q").select("size", every(blocks).alias("a"), dealt(query_blocks).alias("b"), "id", "v")
    grid = left.groupBy("size", "a", "b").cogroup(right.groupBy("size", "a", "b"))
    near = grid.applyInArrow(run, "query long, other long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "other"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", F.col("other").alias(key), "score")
