"""Token counts of texts, from a shared table of frequent word lengths and per-worker caches.

Words are never shuffled.  A sketch over all texts finds the frequent ones; their
token counts are broadcast.  A task looks its words up there, then in a cache that
its Python worker keeps between tasks, and encodes only what neither knows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.llm.word_bpe import WordEncoder

#: white space of either Python or the tokenizer, without the blank and the line feed
_OTHER_SPACE = re.compile("[\t\v\f\r\x1c-\x1f\x85\xa0  -     　]")
_worker_caches: dict[str, RareLengths] = {}


def split_for_lookup(text: str) -> tuple[str, list[str]] | None:
    """Cut a text before its blanks and line feeds, where no token spans the cut.

    Returns the first piece and the others; a piece after a blank is given
    without it, one after a line feed keeps it.  Gives None where white space
    stands side by side or is of another kind, as tokens may then span it.
    """
    first, *rest = text.replace("\n", " \n").split(" ")
    if "" in rest or "\n" in rest or (not first and rest) or _OTHER_SPACE.search(text):
        return None
    return first, rest


def piece_length(encoder: WordEncoder, piece: str) -> int:
    """Tokens of the stretch of text that a piece after the first stands for."""
    return len(encoder.ids(piece) if piece.startswith("\n") else encoder.word_ids(piece, " "))


def frequent_words(docs: DataFrame, text: str, size: int, tracked: int = 60_000, groups: int = 64) -> list[str]:
    """The ``size`` most frequent words over all texts, from mergeable frequency sketches.

    Sketches are bounded by ``tracked`` words, merged first within ``groups`` sets of tasks.
    """
    words = docs.select(F.pmod(F.spark_partition_id(), F.lit(groups)).alias("g"),
                        F.explode(F.split(docs[text], " ")).alias("w")).where("length(w) between 1 and 40")
    sketches = words.groupBy("g").agg(F.expr(f"approx_top_k_accumulate(w, {tracked})").alias("s"))
    # grouped by a constant, as a sketch cannot start from a task without rows
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(s, {tracked})").alias("s"))
    top = merged.select(F.expr(f"approx_top_k_estimate(s, {size})").alias("top")).first()
    return [row["item"] for row in top["top"]] if top else []


class RareLengths(dict):
    """Token counts that a worker has met; encodes what it lacks, and starts afresh when full."""

    def __init__(self, encoder: WordEncoder, size: int):
        super().__init__()
        self.encoder, self.size = encoder, size

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.size:
            self.clear()
        new = self[piece] = piece_length(self.encoder, piece)
        return new


class FrequentLengths(dict):
    """The shared table; what it lacks is looked up in the worker's own."""

    def __init__(self, table: dict[str, int], rare: RareLengths):
        super().__init__(table)
        self.rare = rare

    def __missing__(self, piece: str) -> int:
        return self.rare[piece]


def token_counts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 table_size: int = 10_000, cache_size: int = 400_000) -> DataFrame:
    """(``key``, ``n_bytes``, ``n_tokens``) for every row of ``docs``.

    ``tokenizer_file`` is a byte-level tokenizer for the ``tokenizers`` library;
    counts are those it gives for whole texts, special strings in a text counted
    as it does by default.  Null and empty texts have 0.  ``table_size`` words at
    most are broadcast and a worker keeps ``cache_size`` more; neither changes a
    count.
    """
    model = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = WordEncoder(model)
    table = {w: piece_length(encoder, w) for w in frequent_words(docs, text, table_size)}
    shared = docs.sparkSession.sparkContext.broadcast((model, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_json, frequent = shared.value
        rare = _worker_caches.get(tokenizer_json)
        if rare is None:
            rare = _worker_caches[tokenizer_json] = RareLengths(WordEncoder(tokenizer_json), cache_size)
        length = FrequentLengths(frequent, rare).__getitem__
        for batch in batches:
            totals = []
            for value in batch.column(1):
                text = value.as_py() or ""
                cut = split_for_lookup(text)
                first, rest = cut or (text, [])
                totals.append(len(rare.encoder.ids(first)) + sum(map(length, rest)))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(totals, pa.int64())],
                                  names=[key, "n_bytes", "n_tokens"])

    rows = docs.select(docs[key].cast("long").alias(key), docs[text], F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("long"))
    return rows.mapInArrow(run, f"`{key}` long, n_bytes long, n_tokens long")
