"""Jobs over the ``documents`` and ``embeddings`` tables of a folder.

Each has the form ``job(spark, folder) -> DataFrame`` and reads whole tables.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm import (
    anomaly_rules, conversation_trie, language_id, license_scan, packing, piece_lattice, quality, secret_scan, simhash, source_audit,
    source_mix, token_counts as tokens, vector_search)
from zonal.session import ship_package

TOKEN_LIMIT = 512


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id"):
    """A quarter of the documents, kept from language training to measure it."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes the token limit."""
    counts = tokens.token_counts(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces packed into training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model trained on those that are not held out."""
    docs = read(spark, folder, "documents")
    found = language_id.identify(docs, language_id.train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the anomaly rules keep it."""
    judged = anomaly_rules.judge(read(spark, folder, "documents"), read(spark, folder, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by the co-trained classifiers."""
    docs = read(spark, folder, "documents")
    return quality.score(docs, quality.train(docs, read(spark, folder, "labels")))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License mentions of every document."""
    return license_scan.scan(read(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    pieces = piece_lattice.piece_table(spark, tokenizer("piece_bpe_32k.model"))
    encoded = piece_lattice.encode(read(spark, folder, "documents"), pieces)
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), piece_lattice.text_of(F.col("ids"), pieces).alias("decoded"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return vector_search.search(read(spark, folder, "embeddings"), "vec_id % 100 = 0").withColumnRenamed("query", "query_id")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by credential kind, a digest of their places, and all findings."""
    found = secret_scan.scan(read(spark, folder, "documents").select("doc_id", "text"), spans="found")
    found = found.select("doc_id", "found", F.filter("found", lambda s: s["kind"] < len(secret_scan.CREDENTIALS)).alias("base"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in secret_scan.CREDENTIALS]
    return found.select("doc_id", *counts, F.sha2(secret_scan.as_text(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.as_text(F.col("found")).alias("spans"))


def _count(kind: str):
    number = secret_scan.KINDS.index(kind)
    return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long")


def shared_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Every beginning that conversations share, once each conversation of twenty opens with up to three turns of their first."""
    return conversation_trie.prefix_trie(read(spark, folder, "conversations"), base="conv - conv % 20", head="crc32(cast(conv as string)) % 4")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the wording of every source differs from the others of its language."""
    return source_audit.audit(read(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document is taken so that sources weigh 5, 2 and 1 in turn, in one and a half times the words there are."""
    return source_mix.mix(read(spark, folder, "documents"), weights=(5, 2, 1), share=1.5)
