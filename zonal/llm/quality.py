"""Document quality by co-training: one classifier reads the text, one the page's metadata.

Both start from labelled rows.  In each round a classifier labels the unlabelled
rows that it is sure of for the other one.  Scores of both, calibrated on labelled
rows that neither has learnt from, give the final score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.llm.samples import distinct_sample

METADATA = ("source", "lang", "n_chars")
BUCKETS = 64


def text_features(text: str | None) -> np.ndarray:
    """Shares of every byte value, of distinct words and of words equal to the one before; then length."""
    data = (text or "").encode()
    words = data.split()
    share = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(len(data), 1))
    n = max(len(words), 1)
    same = sum(map(bytes.__eq__, words, words[1:]))
    return np.r_[share, len(set(words)) / n ** 0.9, same / n, np.log1p(len(words)) / 10].astype(np.float32)


def metadata_features(row: tuple) -> np.ndarray:
    """Hashed source and language, and the size class of the stated length; nulls have their own places."""
    source, lang, size = row
    out = np.zeros(2 * BUCKETS + 18, np.float32)
    out[zlib.crc32(repr(source).encode()) % BUCKETS] = 1
    out[BUCKETS + zlib.crc32(repr(lang).encode()) % BUCKETS] = 1
    out[2 * BUCKETS + (17 if size is None else min(16, int(max(size, 0)).bit_length()))] = 1
    return out


@dataclass
class Logistic:
    """Ridge-penalised logistic regression on centred features."""

    mean: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 8) -> Logistic:
        mean = x.mean(axis=0)
        z = np.column_stack([x - mean, np.ones(len(x))]).astype(np.float64)
        w = np.zeros(z.shape[1])
        ridge = penalty * np.r_[np.ones(len(mean)), 1e-6]
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            hessian = (z.T * (p * (1 - p) + 1e-6)) @ z + np.diag(ridge)
            w -= np.linalg.solve(hessian, z.T @ (p - y) + ridge * w)
        return cls(mean, w)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) @ self.weights[:-1] + self.weights[-1], -30, 30)


def _sure(logit: np.ndarray, y: np.ndarray, pool: np.ndarray, precision: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``pool`` beyond the logits at which labelled rows are all but always of one class, and that class."""
    found = np.full(len(pool), -1)
    for good in (1, 0):
        side = 1 if good else -1
        order = np.argsort(-side * logit)
        right = np.cumsum(y[order] == good) / np.arange(1, len(y) + 1)
        enough = np.flatnonzero(right[19:] >= precision) + 19
        if len(enough):
            found[side * pool >= side * logit[order[enough[-1]]]] = good
    rows = np.flatnonzero(found >= 0)
    return rows, found[rows]


@dataclass
class CoTrained:
    """Both classifiers, their combination, and the score below which documents are rejected."""

    text: Logistic
    metadata: Logistic
    both: Logistic
    least: float

    @classmethod
    def fit(cls, views: tuple[np.ndarray, np.ndarray], y: np.ndarray, pools: tuple[np.ndarray, np.ndarray],
            rounds: int = 3, precision: float = 0.99, lost: float = 0.005) -> CoTrained:
        """``y`` is 1 for good and 0 for bad rows; every third row calibrates and does not train."""
        held = np.arange(len(y)) % 3 == 0
        models = [Logistic.fit(v[~held], y[~held]) for v in views]
        for _ in range(rounds):
            given = [_sure(m.logit(v[held]), y[held], m.logit(p), precision) for m, v, p in zip(models, views, pools)]
            models = [Logistic.fit(np.r_[v[~held], p[rows]], np.r_[y[~held], named])
                      for v, p, (rows, named) in zip(views, pools, given[::-1])]
        pair = np.column_stack([m.logit(v[held]) for m, v in zip(models, views)])
        both = Logistic.fit(pair, y[held])
        score = both.logit(pair)
        least = float(np.quantile(score[y[held] == 1], lost, method="lower"))
        return cls(*models, both, min(least, 0.0))

    def score(self, texts: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return self.both.logit(np.column_stack([self.text.logit(texts), self.metadata.logit(metadata)]))


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = np.stack([text_features(t.as_py()) for t in batch.column("text")])
    return texts, np.stack([metadata_features(r) for r in zip(*(batch.column(c).to_pylist() for c in METADATA))])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 10_000) -> CoTrained | None:
    """Learn from at most ``rows`` labelled and as many unlabelled documents, picked by hash.

    None if the labelled ones are all of one class, or too few (under 60), to tell classes apart.
    """
    known = labels.where(labels[label].isNotNull()).groupBy("doc_id").agg(F.min(label).cast("int").alias("_y"))
    ids = docs.select("doc_id").where("doc_id is not null")
    picked = [distinct_sample(side, rows).orderBy(F.xxhash64("doc_id")).limit(rows) for side in (
        ids.join(known, "doc_id"), ids.join(known, "doc_id", "left_anti").withColumn("_y", F.lit(-1)))]
    chosen = F.broadcast(picked[0].union(picked[1]).distinct())  # 2 * rows rows at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                both = np.column_stack(_features(batch))
                yield pa.record_batch([batch.column("doc_id"), batch.column("_y"), pa.array([r.tobytes() for r in both])],
                                      names=["id", "y", "x"])

    table = docs.select("doc_id", "text", *METADATA).join(chosen, "doc_id").mapInArrow(run, "id long, y int, x binary").toArrow()
    table = table.sort_by("id")
    y = table.column("y").to_numpy()
    if (y >= 0).sum() < 60 or len(set(y[y >= 0][::3])) < 2 or len(set(y[y >= 0])) < 2:
        return None
    x = np.frombuffer(b"".join(table.column("x").to_pylist()), np.float32).reshape(len(y), -1)
    views = x[:, :259], x[:, 259:]
    return CoTrained.fit(tuple(v[y >= 0] for v in views), y[y >= 0], tuple(v[y < 0] for v in views))


def score(docs: DataFrame, model: CoTrained | None) -> DataFrame:
    """``doc_id``, ``text_score``, ``metadata_score``, ``quality_score`` (0 to 1) and ``accepted`` for every row.

    Without a model every score is null and every row accepted.
    """
    schema = "doc_id long, text_score double, metadata_score double, quality_score double, accepted boolean"
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                scores = [pa.nulls(part.num_rows, pa.float64())] * 3
                accepted = np.ones(part.num_rows, bool)
                if model:
                    texts, metadata = _features(part)
                    logits = model.text.logit(texts), model.metadata.logit(metadata), model.score(texts, metadata)
                    accepted = logits[2] >= model.least
                    scores = [pa.array(1 / (1 + np.exp(-v))) for v in logits]
                yield pa.record_batch([part.column("doc_id"), *scores, pa.array(accepted)],
                                      names=["doc_id", "text_score", "metadata_score", "quality_score", "accepted"])

    return docs.select(F.col("doc_id").cast("long"), "text", *METADATA).mapInArrow(run, schema)


def keep_accepted(docs: DataFrame, model: CoTrained | None) -> DataFrame:
    """``docs`` without the rows that the model rejects; all columns stay."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                yield part.filter(pa.array(shared.value.score(*_features(part)) >= shared.value.least))

    return docs.mapInArrow(run, docs.schema)
