"""How far the wording of each source lies from the others of its language.

Each language gets a ``CountVectorizer`` without a limit on its vocabulary, so every
term in enough documents counts.  Sparse document vectors are added up by source, and
the sums become smoothed term shares in whole billionths.  Sources are compared block by
block: a task takes a block of terms with all sources and gives what the block
adds to each pair's distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonal.llm.stored import stored
from zonal.session import run_dir

NOT_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LARGEST_INT = 2 ** 31 - 1
#: shares are whole numbers of this part of one
UNIT = 1_000_000_000
#: sources times terms that one task compares at a time
CELLS = 100_000


def terms(text: Column) -> Column:
    """Runs of letters and of characters beyond ASCII, in order; A to Z become small, null has none."""
    def small(t: Column) -> Column:
        # replacing letter by letter takes many times as long as lower(), which does the same to ASCII
        return F.when(F.octet_length(t) == F.length(t), F.lower(t)).otherwise(F.translate(t, UPPER, LOWER))

    def found(t: Column) -> Column:
        return F.filter(F.split(t, NOT_TERM), lambda term: term != "")

    return F.when(F.octet_length(text) == F.length(text), found(F.lower(text))).otherwise(F.transform(found(text), small))


def term_counts(docs: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """(``lang``, ``index``, ``term``) of all terms in at least ``least_docs`` documents of a language, and
    (``lang``, ``source``, ``index``, ``count``) of those that occur, from (``lang``, ``source``, ``terms``).

    Languages are vectorized one by one; those with too few documents have no terms."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "source_audit")
    large = docs.groupBy("lang").agg(F.count("*").alias("n")).where(F.col("n") >= least_docs).orderBy("lang").collect()
    spark.createDataFrame([], "lang string, index int, term string").write.parquet(f"{path}/terms/none")
    spark.createDataFrame([], "lang string, source string, index int, count long").write.parquet(f"{path}/counts/none")
    for number, (lang, _) in enumerate(large):
        # the empty term stands in every document, so that there is always a vocabulary; it is left out afterwards
        own = docs.where(F.col("lang") == lang).select("source", F.array_append("terms", F.lit("")).alias("terms"))
        model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(least_docs), vocabSize=LARGEST_INT).fit(own)
        model.write().save(f"{path}/models/{number}")
        vocabulary = spark.read.parquet(f"{path}/models/{number}/data").select(F.posexplode("vocabulary").alias("index", "term"))
        vocabulary.where("term != ''").select(F.lit(lang).alias("lang"), "index", "term").write.parquet(f"{path}/terms/{number}")
        vector = F.unwrap_udt("vector")
        entries = model.transform(own).select("source", F.explode(F.arrays_zip(vector["indices"].alias("index"), vector["values"].alias("count"))).alias("e"))
        sums = entries.groupBy("source", "e.index").agg(F.sum(F.col("e.count").cast("long")).alias("count"))
        sums.select(F.lit(lang).alias("lang"), "source", "index", "count").write.parquet(f"{path}/counts/{number}")
    vocabulary = spark.read.schema("lang string, index int, term string").parquet(f"{path}/terms/*")
    counts = spark.read.schema("lang string, source string, index int, count long").parquet(f"{path}/counts/*")
    return vocabulary, counts.join(vocabulary.select("lang", "index"), ["lang", "index"], "left_semi")


def _share(count: str, smoothing: int) -> Column:
    """Smoothed share of a term, in UNIT parts, from ``count``, ``total`` and ``n_terms``; exact at any size."""
    return F.expr(f"1 + ({UNIT}BD * (cast({count} as decimal(20)) + {smoothing})) div (cast(total as decimal(20)) + {smoothing} * cast(n_terms as decimal(11)))")


def _distances(block: pd.DataFrame) -> pd.DataFrame:
    """What one block of terms adds to the distance of every pair of sources.

    Rows without an index give the share of terms that a source lacks."""
    base = block[block["index"] < 0].sort_values("source")
    names, absent = base["source"].to_numpy(), base["share"].to_numpy(np.int64)
    held = block[block["index"] >= 0]
    _, column = np.unique(held["index"].to_numpy(), return_inverse=True)
    shares = np.repeat(absent[:, None], column.max() + 1 if len(column) else 0, axis=1)
    shares[np.searchsorted(names, held["source"].to_numpy()), column] = held["share"].to_numpy(np.int64)
    first, second = np.triu_indices(len(names), 1)
    value = np.concatenate([np.abs(shares[i + 1:] - shares[i]).sum(axis=1) for i in range(len(names))]) if len(names) else first
    return pd.DataFrame({"lang": block["lang"].iloc[0], "a": names[first], "b": names[second], "value": value})


def audit(docs: DataFrame, least_docs: int = 30, smoothing: int = 5, top: int = 50, lang: str = "lang", source: str = "source",
          text: str = "text") -> DataFrame:
    """(``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``) for every source of every language.

    Part ``pair`` gives each other source of the language and the summed difference of
    their term shares; part ``term`` the ``top`` terms that the source uses more than its
    language does.  Shares are in billionths, smoothed by ``smoothing`` occurrences a term.
    Ranks go down by value, equal ones by item.  Null texts, languages and sources count as
    empty.  A language without terms in ``least_docs`` documents has distances of 0 and no terms.
    """
    rows = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))],
                       terms(F.coalesce(docs[text], F.lit(""))).alias("terms"))
    groups = stored(rows.select("lang", "source").distinct(), "groups")
    vocabulary, counts = term_counts(rows, least_docs)
    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"))
    totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left").join(
        sizes, "lang", "left").na.fill(0, ["total", "n_terms"])
    totals = stored(totals, "totals")
    used = stored(counts.join(totals, ["lang", "source"]).select("lang", "source", "index", "count", _share("count", smoothing).alias("share")), "shares")

    whole = used.groupBy("lang", "index").agg(F.sum("count").alias("count"))
    whole = whole.join(totals.groupBy("lang").agg(F.sum("total").alias("total"), F.first("n_terms").alias("n_terms")), "lang")
    usual = whole.join(vocabulary, ["lang", "index"]).select("lang", "index", "term", _share("count", smoothing).alias("usual"))
    more = used.join(usual, ["lang", "index"]).where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top_terms = more.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)

    # as many terms to a block as keep it at CELLS, whatever the number of sources
    width = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.floor(CELLS / F.count("*"))).alias("width"))
    blocks = used.join(width, "lang").select("lang", F.floor(F.col("index") / F.col("width")).alias("block"), "source", "index", "share")
    absent = F.when(F.col("n_terms") > 0, _share("0", smoothing)).otherwise(0)
    numbers = blocks.select("lang", "block").union(groups.select("lang", F.lit(0).cast("long"))).distinct()
    base = totals.join(numbers, "lang").select("lang", "block", "source", F.lit(-1).alias("index"), absent.alias("share"))
    parts = blocks.unionByName(base).groupBy("lang", "block").applyInPandas(_distances, "lang string, a string, b string, value long")
    pairs = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = pairs.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                  F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("p"), "value")
    pair_rows = both.select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value").withColumn("rank", F.row_number().over(by_value))
    return pair_rows.unionByName(top_terms)
