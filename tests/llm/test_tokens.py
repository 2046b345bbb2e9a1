"""Token counts, packing and piece ids against the tokenizer libraries (made-up texts)."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from zonal.llm import packing, piece_lattice, queries, token_counts

TEXTS = [None, "", " ", "a  b", " x y ", "\n\na\n b", "x<|endoftext|> y, it's", "a\x1cb\tc", "Ärger über ΣΑΣ, œuvre!", "漢字 かな 🎉",
         "été été", "the the the", "the the the", "z " * 5000, "word." * 900]
SCHEMA = "doc_id long, text string, n_tokens string, ids string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(TEXTS)], SCHEMA)


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("limits", [{}, {"table_size": 1, "cache_size": 2}])
def test_counts_equal_the_library(docs, limits):
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.token_counts(docs, _file("byte_bpe_50k.json"), **limits).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}


def test_counts_of_no_documents(docs):
    assert token_counts.token_counts(docs.where("false"), _file("byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(docs.where("false"), _file("word_bpe_49k.json")).count() == 0


def test_packed_pieces_hold_all_ids_without_gaps(docs):
    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    rows = packing.pack_documents(docs, _file("word_bpe_49k.json")).collect()
    want = set()
    for i, t in enumerate(TEXTS):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want |= {(i, k // 2048, k, len(ids[k:k + 2048]), zlib.crc32(ids[k:k + 2048].tobytes())) for k in range(0, len(ids), 2048)}
    assert {tuple(r)[:5] for r in rows} == want and len(rows) == len(want)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_best_fit_keeps_every_capacity():
    capacity = packing.Capacity(tokens=10, documents=2, attention=60)
    lengths = [8, 7, 7, 3, 3, 2, 1, 1, 1, 1]
    place, offset = packing.best_fit(lengths, capacity)
    for sequence in set(place):
        own = [n for n, p in zip(lengths, place) if p == sequence]
        assert sum(own) <= 10 and len(own) <= 2 and (sum(n * n for n in own) <= 60 or len(own) == 1)


def test_piece_ids_equal_the_library_and_decode_back(spark, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    pieces = piece_lattice.piece_table(spark, _file("piece_bpe_32k.model"))
    unbroken = "".join(chr(0x4E00 + i * 37 % 20000) for i in range(20_000))
    some = docs.where("length(coalesce(text, '')) < 1000").select("doc_id", "text")
    rows = some.union(some.limit(5)).union(spark.createDataFrame([(None, "no id"), (None, "no id"), (900, unbroken)], some.schema))
    encoded = piece_lattice.encode(rows, pieces)
    got = encoded.join(piece_lattice.decode(encoded, pieces), "row").select("doc_id", "ids", "text").collect()
    want = [(r["doc_id"], library.encode(r["text"] or ""), r["text"] or "") for r in rows.collect()]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_pieces_of_long_words_are_found_without_a_shuffle(spark, tmp_path):
    library = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    # made up for the test: one word of letters and digits, as in encoded files, and words that repeat
    texts = ["".join(chr(48 + i * i * 7 % 75) for i in range(50_000)), "the pieces of the words " * 2000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.piece_ids(spark, str(tmp_path))
    assert sorted((r["doc_id"], r["ids"], r["decoded"]) for r in found.collect()) == [(i, library.encode(t), t) for i, t in enumerate(texts)]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
