"""Packing of tokenized documents into fixed-length sequences by vector best fit.

A document is tokenized, closed with an end mark and, only where it is longer
than a sequence, cut.  Pieces are then dealt evenly into blocks, and within a
block every piece goes, longest first, to the open sequence that suits it best
under all capacities at once.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.llm.word_bpe import WordEncoder
from zonal.session import cut_lineage

#: separators that Python's split() takes for white space and tokenizers do not
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_worker_caches: dict[str, WordIds] = {}
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Packed ids of the words that a worker has met; encodes what it lacks, and starts afresh when full."""

    def __init__(self, encoder: WordEncoder, size: int):
        super().__init__()
        self.encoder, self.size = encoder, size

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.size:
            self.clear()
        ids = self.encoder.ids(word) if _NOT_SPACE.search(word) else self.encoder.word_ids(word)
        new = self[word] = array("I", ids).tobytes()
        return new


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold; attention cost is the sum of squared document lengths."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048


def document_pieces(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", length: int = 2048,
                    end_id: int = 0, cache_size: int = 250_000) -> DataFrame:
    """Pieces of every document's ids: ``piece`` from 0, ``start`` and ``length`` in ids, CRC32 of the ids.

    The tokenizer must drop white space and treat words on their own; the ids of
    a word are then kept by the Python worker, ``cache_size`` words at most.  A
    null text is empty: one piece with the end mark.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _worker_caches.get(shared.value)
        if words is None:
            words = _worker_caches[shared.value] = WordIds(WordEncoder(shared.value, lower=True), cache_size)
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            out = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py() or ""
                data = b"".join(map(words.__getitem__, [text] if _NOT_SPACE.search(text) else text.split())) + end
                for n, start in enumerate(range(0, len(data), 4 * length)):
                    piece = data[start:start + 4 * length]
                    out.append((doc, n, start // 4, len(piece) // 4, zlib.crc32(piece)))
            columns = list(zip(*out)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(docs[key].cast("long"), docs[text]).mapInArrow(run, PIECES)


def best_fit(lengths: list[int], capacity: Capacity, minor: float = 1e-6) -> tuple[list[int], list[int]]:
    """Sequence and offset of every piece, given longest first.

    Of the open sequences that can take a piece under every capacity, it goes to
    the one left with the smallest weighted norm of unused capacity: tokens weigh
    1, documents and attention cost ``minor``.  Sequences with equal unused
    capacities are alike and compete once.  The search starts at the tightest
    token fit and ends where unused tokens alone outweigh the best norm so far.
    """
    states: list[dict[tuple[int, int], list[int]]] = [{} for _ in range(capacity.tokens + 1)]
    levels = 0  # bit r is set if a sequence with r unused tokens is open
    opened = 0
    place, offset = [], []
    for size in lengths:
        cost, best, norm = size * size, None, float("inf")
        rest = levels >> size
        while rest:
            unused = (rest & -rest).bit_length() - 1
            rest &= rest - 1
            gap = (unused / capacity.tokens) ** 2
            if gap >= norm:
                break
            for documents, attention in states[size + unused]:
                if documents >= 1 and attention >= cost:
                    score = gap + minor * (((documents - 1) / capacity.documents) ** 2
                                           + ((attention - cost) / capacity.attention) ** 2)
                    if score < norm:
                        best, norm = (size + unused, documents, attention), score
        if best:
            room, documents, attention = best
            alike = states[room][documents, attention]
            chosen = alike.pop()
            if not alike:
                del states[room][documents, attention]
                if not states[room]:
                    levels ^= 1 << room
        else:
            room, documents, attention = capacity.tokens, capacity.documents, capacity.attention
            chosen, opened = opened, opened + 1
        place.append(chosen)
        offset.append(capacity.tokens - room)
        room -= size
        if room and documents > 1:
            states[room].setdefault((documents - 1, attention - cost), []).append(chosen)
            levels |= 1 << room
    return place, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), block: int = 20_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and gapless ``offset``.

    Pieces are dealt by hash into blocks of about ``block`` rows, so every block
    has the whole mix of lengths and loses at most its last sequence's rest.
    """
    pieces = cut_lineage(pieces)
    blocks = max(1, -(-pieces.count() // block))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        place, offset = best_fit(part["length"].tolist(), capacity)
        return part.assign(sequence_id=np.array(place) * blocks + part["block"], offset=offset).drop(columns="block")

    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(run, PIECES + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                   capacity: Capacity = Capacity()) -> DataFrame:
    """Every piece of every document with its place; see :func:`document_pieces` and :func:`pack`."""
    placed = pack(document_pieces(docs, tokenizer_file, key, text, capacity.tokens), capacity)
    return placed.withColumnRenamed("doc_id", key)
