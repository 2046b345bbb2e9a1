"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``folder``
holds the ``documents`` and ``labels`` tables.  :func:`run` writes every stage's
result to the shared work folder and reads it back for the next one, so a lost
executor never sends the job back past the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonal.llm import language_id, packing, quality, secret_scan, simhash
from zonal.llm.queries import held_out, read, tokenizer
from zonal.session import run_dir


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the co-trained classifiers accept."""
    return quality.keep_accepted(docs, quality.train(docs, read(spark, folder, "labels")))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language of the corpus; those without letters or without a clear language go."""
    model = language_id.train(docs.where(~held_out()))
    return language_id.keep_languages(docs, model, model.languages, least=language_id.clear_score(docs.where(held_out()), model))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets overwritten in place."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the remaining documents, packed into sequences."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("language ID", drop_unknown_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read(spark, folder, "documents")
    out = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
