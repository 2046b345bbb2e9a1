"""Quality rules by isolation forest: documents whose text statistics are easily set apart.

Trees split the range of the statistics at random; a row that few splits set apart
from ordinary documents is unusual.  Where ordinary documents lie, and which score counts
as unusual, is told by all labelled rows: tasks count them, and only the counts are brought together.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.llm.thresholds import least_kept
from zonal.session import cut_lineage

SPACE, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
UPPER, DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHAPES = ["n_distinct_words", "n_upper", "n_digits", "n_lines"]
STATISTICS = COUNTS + SHAPES


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside windows of ``size`` words that stand twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    inside = np.zeros(len(words), dtype=bool)
    for i, window in enumerate(windows):
        j = first.setdefault(window, i)
        if i != j:
            inside[i:i + size] = inside[j:j + size] = True
    return int(inside.sum())


def text_statistics(text: str | None) -> list[int]:
    """STATISTICS of a text; a null text counts as empty."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]

    def count(chars: bytes) -> int:
        return len(data) - len(data.translate(None, chars))

    return [len(words), len(text or "") - count(SPACE), count(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
            len(set(words)), count(UPPER), count(DIGITS), len(lines)]


def shares(rows: np.ndarray) -> np.ndarray:
    """Statistics as shares that do not depend on a text's length."""
    words, chars, symbols, dup_lines, repeats, distinct, upper, digits, lines = np.maximum(rows, 0).astype(np.float64).T
    one_word, one_char = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack([chars / one_word, symbols / one_char, dup_lines / np.maximum(lines, 1), repeats / one_word,
                            # texts reuse common words the more the longer they are
                            distinct / one_word ** 0.9, upper / one_char, digits / one_char])


class IsolationForest:
    """Random trees of ``levels`` splits.  Node ``i`` of a tree has the children 2 i + 1 and 2 i + 2.

    Splits fall anywhere between ``low`` and ``high``, so they also cut off regions
    where no ordinary row lies but others may."""

    def __init__(self, low: np.ndarray, high: np.ndarray, trees: int = 100, levels: int = 8, seed: int = 7):
        random = np.random.default_rng(seed)
        self.levels, every = levels, np.arange(trees)
        self.feature, self.split = np.zeros((trees, 2 ** levels - 1), int), np.zeros((trees, 2 ** levels - 1))
        boxes = {0: (np.tile(low, (trees, 1)), np.tile(high, (trees, 1)))}
        for node in range(2 ** levels - 1):
            a, b = boxes.pop(node)
            f = random.integers(a.shape[1], size=trees)
            at = random.uniform(a[every, f], b[every, f])
            self.feature[:, node], self.split[:, node] = f, at
            boxes[2 * node + 1], boxes[2 * node + 2] = (a, b.copy()), (a.copy(), b)
            boxes[2 * node + 1][1][every, f] = boxes[2 * node + 2][0][every, f] = at
        self.depth = np.full((trees, 2 ** levels), float(levels))
        self.usual = 1.0

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """The leaf of every row, tree by tree."""
        every = np.arange(len(rows))
        for feature, split in zip(self.feature, self.split):
            node = np.zeros(len(rows), int)
            for _ in range(self.levels):
                node = 2 * node + 1 + (rows[every, feature[node]] > split[node])
            yield node - (2 ** self.levels - 1)

    def count(self, rows: np.ndarray) -> np.ndarray:
        """Rows in each leaf of each tree."""
        return np.array([np.bincount(leaf, minlength=2 ** self.levels) for leaf in self.leaves(rows)])

    def learn(self, counts: np.ndarray, sample: int = 256) -> None:
        """Take over how ordinary rows lie, from the ``count`` of all of them.

        A branch ends where fewer than two of ``sample`` rows would be left on average."""
        total = counts[0].sum()
        sample = min(sample, total)
        self.usual = max(float(mean_depth(np.array(sample))), 1e-9)
        held = counts * (sample / total)
        self.depth = self.levels + mean_depth(held)
        for level in range(self.levels - 1, -1, -1):
            held = held.reshape(len(held), -1, 2).sum(axis=2)
            ends = np.repeat(held < 2, 2 ** (self.levels - level), axis=1)
            self.depth = np.where(ends, level, self.depth)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; the shorter the mean path to a row's leaf, the higher."""
        total = np.zeros(len(rows))
        for depth, leaf in zip(self.depth, self.leaves(rows)):
            total += depth[leaf]
        return 2.0 ** (-total / len(self.depth) / self.usual)


def mean_depth(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random binary tree of ``n`` rows isolates one."""
    others = np.maximum(n - 1, 1)
    return np.where(n < 2, 0.0, 2 * (np.log(others) + 0.5772156649 + 0.5 / others - others / (others + 1)))


def fit(labelled: DataFrame) -> IsolationForest | None:
    """A forest over the range of all ``labelled`` rows (STATISTICS, ``_good``) that knows how all good ones lie; None without good ones."""
    def table(batch: pa.RecordBatch) -> np.ndarray:
        return shares(np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in STATISTICS]))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = table(batch)
                yield pa.record_batch([pa.array(range(rows.shape[1])), pa.array(rows.min(axis=0)), pa.array(rows.max(axis=0))], names=["f", "low", "high"])

    good = labelled.where("_good = 1")
    if good.isEmpty():
        return None
    found = labelled.mapInArrow(ranges, "f long, low double, high double").groupBy("f").agg(F.min("low"), F.max("high")).orderBy("f").collect()
    forest = IsolationForest(np.array([r[1] for r in found]), np.array([r[2] for r in found]))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(forest.count(table(batch)) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.record_batch([pa.array(range(total.size)), pa.array(total.ravel())], names=["leaf", "n"])

    # one number for each leaf, whatever the number of rows
    counts = np.zeros(forest.depth.shape, np.int64)
    for leaf, n in good.mapInArrow(places, "leaf long, n long").groupBy("leaf").agg(F.sum("n")).collect():
        counts.flat[leaf] = n
    forest.learn(counts)
    return forest


def statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and STATISTICS for every row."""
    schema = ", ".join([f"`{key}` long", *(f"{c} long" for c in STATISTICS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(t.as_py()) for t in batch.column(1)], dtype=np.int64).reshape(-1, len(STATISTICS))
            yield pa.record_batch([batch.column(0), *map(pa.array, np.ascontiguousarray(rows.T))], names=[key, *STATISTICS])

    return docs.select(docs[key].cast("long").alias(key), docs[text]).mapInArrow(run, schema)


def with_anomaly(rows: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """``rows`` with ``anomaly``, the forest's score of their STATISTICS; 0 without a forest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in STATISTICS])
            score = forest.score(shares(table)) if forest else np.zeros(len(table))
            yield pa.record_batch([*batch.columns, pa.array(score)], names=[*batch.schema.names, "anomaly"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("anomaly", T.DoubleType())]))


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", lost: float = 0.005) -> DataFrame:
    """``key``, STATISTICS, ``base_failed``, ``anomaly`` (0 to 1) and ``kept`` for every row.

    A document fails the base rules with under 50 words or with over half of them
    in repeated windows.  The forest learns from all good rows of ``labels``
    (1 good, 0 bad), and the threshold lets at most a share ``lost`` of
    those go.  Without labelled rows only the base rules decide.
    """
    stats = cut_lineage(statistics(docs, key, text))
    known = labels.where(labels[label].isNotNull()).select(labels[key].alias("_id"), labels[label].cast("int").alias("_good"))
    labelled = cut_lineage(stats.join(known, stats[key] == known["_id"]).where("n_words >= 50").select("_id", *STATISTICS, "_good").distinct())
    forest = fit(labelled)
    usual = 1 - F.col("anomaly")
    least = least_kept(with_anomaly(labelled.where("_good = 1"), forest), usual, lost) if forest else 0.0
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return with_anomaly(stats, forest).withColumns({"base_failed": failed, "kept": ~failed & (usual >= least)})
