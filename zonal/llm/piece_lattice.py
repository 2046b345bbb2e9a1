"""SentencePiece encoding and decoding of whole tables.

A byte-pair model's scores order merges and do not add up along a path, so words are taken
apart by merges.  No piece spans two words, so a text's ids are those of its words.  Texts stay where
they are read: neither words nor ids are shuffled.  The vocabulary, which has a fixed size, goes to
all tasks, and every Python worker keeps the ids of words that it has met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.llm.piece_merges import Vocabulary
from zonal.llm.stored import stored

#: texts whose new words are taken apart together
TEXTS = 500


def piece_table(spark: SparkSession, model_file: str) -> Broadcast[Vocabulary]:
    """The pieces of a byte-pair model, for all tasks."""
    return spark.sparkContext.broadcast(Vocabulary(model_file))


def encode(docs: DataFrame, pieces: Broadcast[Vocabulary], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``row``, ``ids``) for every row: the ids of its text, without begin or end marks.

    Null and empty texts have no ids.  Rows may repeat a ``key`` or have none; ``row`` tells them apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                some = batch.slice(start, TEXTS)
                ids = pieces.value.encode(some.column(2).to_pylist())
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.record_batch([some.column(0), some.column(1), lists], names=found.names)

    rows = docs.select(docs[key].alias(key), F.monotonically_increasing_id().alias("row"), docs[text])
    found = T.StructType([*rows.schema.fields[:2], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return stored(rows.mapInArrow(run, found), "encoded")


def text_of(ids: Column, pieces: Broadcast[Vocabulary]) -> Column:
    """The text that ``ids`` stand for; empty for null."""

    @F.arrow_udf("string")
    def read(lists: pa.Array) -> pa.Array:
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        return pa.array([pieces.value.text(flat[start:end].tolist()) for start, end in zip([0, *ends], ends)], pa.string())

    return read(ids)


def decode(encoded: DataFrame, pieces: Broadcast[Vocabulary], key: str = "row") -> DataFrame:
    """(``key``, ``text``) for every row of ids."""
    return encoded.select(key, text_of(F.col("ids"), pieces).alias("text"))
