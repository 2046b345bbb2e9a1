"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are read in stretches of bytes.  One network reads each stretch forwards,
one backwards; together they give every position a probability for each language,
and a document has the mean over all of its positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.llm.samples import distinct_sample
from zonal.llm.thresholds import least_kept

UNKNOWN = "und"


def stretches(data: bytes, length: int) -> np.ndarray:
    """All bytes of a text in rows of ``length``; zeros fill the last one."""
    flat = np.zeros(-(-len(data) // length) * length, dtype=np.uint8)
    flat[:len(data)] = np.frombuffer(data, dtype=np.uint8)
    return flat.reshape(-1, length)


def _squash(x: np.ndarray) -> None:
    """x / (1 + |x|) in place: an S-shaped curve from -1 to 1 with slope (1 - |y|)^2, cheaper than tanh."""
    size = np.abs(x)
    size += 1
    x /= size


class ByteGru:
    """Two gated recurrent layers, one for each direction, and a softmax over their states.

    Arrays hold one column for each stretch, so every operation runs over long rows.
    """

    def __init__(self, classes: int, hidden: int = 8, seed: int = 5):
        random = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return random.normal(0, 0.3, shape).astype(np.float32)

        self.hidden = hidden
        # for each direction: what a byte adds to both gates and the candidate, and what the last state adds
        self.params = [weights(3 * hidden, 256), weights(3 * hidden, hidden), weights(3 * hidden, 256),
                       weights(3 * hidden, hidden), weights(classes, 2 * hidden), np.zeros((classes, 1), np.float32)]

    def _read(self, x: np.ndarray, inputs: np.ndarray, state: np.ndarray, trace: list | None = None) -> Iterator[np.ndarray]:
        """The state after each step over ``x`` (steps by stretches)."""
        n = self.hidden
        h = np.zeros((n, x.shape[1]), np.float32)
        for codes in x.astype(np.intp):
            a, b = np.empty((3 * n, len(codes)), inputs.dtype), state @ h
            inputs.take(codes, axis=1, out=a, mode="clip")
            gates = a[:2 * n]
            gates += b[:2 * n]
            _squash(gates)
            gates += 1
            gates *= 0.5
            keep, reset, new = gates[:n], gates[n:], a[2 * n:]
            new += reset * b[2 * n:]
            _squash(new)
            if trace is not None:
                trace.append((h, keep, reset, new, b[2 * n:]))
            h = h - new
            h *= keep
            h += new
            yield h

    def pooled(self, x: np.ndarray) -> np.ndarray:
        """Class probabilities of ``x`` (steps by stretches), summed over the positions that hold a byte."""
        fi, fs, bi, bs, out, bias = self.params
        n = self.hidden
        ahead = [out[:, :n] @ h + bias for h in self._read(x, fi, fs)]
        total = np.zeros((len(out), x.shape[1]), np.float32)
        for codes, logits, h in zip(x[::-1], ahead[::-1], self._read(x[::-1], bi, bs)):
            logits += out[:, n:] @ h
            np.exp(logits, out=logits)
            logits *= (codes > 0) / logits.sum(axis=0)
            total += logits
        return total

    def gradients(self, x: np.ndarray, label: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all positions that hold a byte, and its gradient, back through time."""
        fi, fs, bi, bs, out, bias = self.params
        n = self.hidden
        traces: tuple[list, list] = ([], [])
        ahead, behind = list(self._read(x, fi, fs, traces[0])), list(self._read(x[::-1], bi, bs, traces[1]))[::-1]
        states = np.concatenate([np.array(ahead), np.array(behind)], axis=1)
        p = np.exp(out @ states + bias)
        p /= p.sum(axis=1, keepdims=True)
        held = (x > 0).astype(np.float32)
        every = np.arange(x.shape[1])
        loss = float(-(np.log(p[:, label, every] + 1e-9) * held).sum() / held.sum())
        p[:, label, every] -= 1
        p *= (held / held.sum())[:, None]
        back = out.T @ p
        sides = []
        for x_, inputs, state, trace, d in ((x, fi, fs, traces[0], back[:, :n]), (x[::-1], bi, bs, traces[1], back[::-1, n:])):
            d_in, d_state = np.empty((len(x), *inputs.shape[:1], x.shape[1]), np.float32), np.zeros_like(state)
            dh = np.zeros((n, x.shape[1]), np.float32)
            for t in range(len(x) - 1, -1, -1):
                h, keep, reset, new, pull = trace[t]
                dh = dh + d[t]
                d_new = dh * (1 - keep) * (1 - np.abs(new)) ** 2
                # a gate is (1 + y) / 2, so y is 2 g - 1 and its slope half that of y
                d_gates = np.concatenate([dh * (h - new) * (1 - np.abs(2 * keep - 1)) ** 2 / 2,
                                          d_new * pull * (1 - np.abs(2 * reset - 1)) ** 2 / 2])
                d_sum = np.concatenate([d_gates, d_new * reset])
                d_in[t, :2 * n], d_in[t, 2 * n:] = d_gates, d_new
                d_state += d_sum @ h.T
                dh = dh * keep + state.T @ d_sum
            codes = x_.ravel()
            by_byte = np.stack([np.bincount(codes, d_in[:, k].ravel(), 256) for k in range(3 * n)])
            sides += [by_byte.astype(np.float32), d_state]
        return loss, [*sides, np.einsum("tcb,thb->ch", p, states), p.sum(axis=(0, 2))[:, None]]

    def fit(self, x: np.ndarray, label: np.ndarray, steps: int = 200, batch: int = 256, rate: float = 0.02, seed: int = 3) -> None:
        """Adam over random batches of ``x`` (rows by steps)."""
        random = np.random.default_rng(seed)
        mean = [np.zeros_like(p) for p in self.params]
        square = [np.zeros_like(p) for p in self.params]
        for step in range(1, steps + 1):
            rows = random.integers(0, len(x), batch)
            _, grads = self.gradients(np.ascontiguousarray(x[rows].T), label[rows])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for p, m, s, g in zip(self.params, mean, square, grads):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)


class LanguageModel:
    """A trained network with the names of its languages."""

    def __init__(self, network: ByteGru, languages: list[str], length: int):
        self.network, self.languages, self.length = network, languages, length

    def predict(self, texts: list[str | None], block: int = 2048) -> list[tuple[str, float]]:
        """Language and mean probability of every text; ``und`` and 0 without a letter."""
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        result = [(UNKNOWN, 0.0)] * len(texts)
        if not known or not self.languages:
            return result
        rows = [stretches(texts[i].encode().lower(), self.length) for i in known]
        owner = np.repeat(np.arange(len(known)), [len(r) for r in rows])
        x = np.concatenate(rows)
        total = np.zeros((len(known), len(self.languages)))
        for at in range(0, len(x), block):
            np.add.at(total, owner[at:at + block], self.network.pooled(np.ascontiguousarray(x[at:at + block].T)).T)
        total /= total.sum(axis=1, keepdims=True)
        for i, row in zip(known, total):
            result[i] = (self.languages[int(row.argmax())], min(1.0, float(row.max())))
        return result


def train(examples: DataFrame, text: str = "text", lang: str = "lang", rows: int = 4000, length: int = 64,
          per_text: int = 8) -> LanguageModel:
    """Fit on at most ``rows`` different texts with a language, and ``per_text`` stretches
    from anywhere in each, all picked by hash."""
    body = examples[text]
    spots = [F.pmod(F.xxhash64(body, F.lit(k)), F.greatest(F.length(body) - length + 1, F.lit(1))) for k in range(per_text)]
    known = examples.where(examples[lang].isNotNull() & (F.length(body) > 0)).select(
        F.array(*[body.substr((at + 1).cast("int"), F.lit(length)) for at in spots]).alias("parts"),
        examples[lang].cast("string").alias("lang"))
    found = distinct_sample(known, rows).orderBy(F.xxhash64("parts", "lang")).limit(rows).collect()
    sample = [(np.concatenate([stretches(part.encode().lower(), length) for part in r["parts"]]), r["lang"]) for r in found]
    languages = sorted({lang for _, lang in sample})
    network = ByteGru(len(languages))
    if sample:
        x = np.concatenate([part for part, _ in sample])
        label = np.repeat([languages.index(lang) for _, lang in sample], [len(part) for part, _ in sample])
        network.fit(x, label)
    return LanguageModel(network, languages, length)


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``lang_pred``, ``score``) for every row, from whole texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                names, scores = zip(*shared.value.predict(part.column(1).to_pylist()))
                yield pa.record_batch([part.column(0), pa.array(names), pa.array(scores)], names=[key, "lang_pred", "score"])

    return docs.select(docs[key].cast("long").alias(key), docs[text]).mapInArrow(run, f"`{key}` long, lang_pred string, score double")


def clear_score(examples: DataFrame, model: LanguageModel, lost: float = 0.005, text: str = "text", lang: str = "lang") -> float:
    """The highest score that loses at most a share ``lost`` of the texts whose language is told right.

    ``examples`` are texts with a language that the model was not trained on; all of
    them count.  Without a right one the score is 0.5.
    """
    names = F.array(*[F.lit(name) for name in model.languages]).cast("array<string>")
    known = examples.select(examples[text].alias("text"), F.array_position(names, examples[lang].cast("string")).alias("language"))
    found = identify(known.where("language > 0"), model, "language")
    least = least_kept(found.where(F.array_position(names, F.col("lang_pred")) == F.col("language")), F.col("score"), lost)
    return 0.5 if least is None else least


def keep_languages(docs: DataFrame, model: LanguageModel, wanted: list[str], least: float = 0.5, text: str = "text") -> DataFrame:
    """Rows of ``docs`` in one of the ``wanted`` languages with a score of at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = shared.value.predict(part.column(text).to_pylist())
                yield part.filter(pa.array([name in wanted and score >= least for name, score in found]))

    return docs.mapInArrow(run, docs.schema)
