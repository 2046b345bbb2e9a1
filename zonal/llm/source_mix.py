"""A mix of sources that meets a word budget for each of them.

Sources share the budget of the mix by weight.  A source that may give at most
``most`` times what it has stops there, and the others share what it leaves.  A
target is met with whole documents: all of them as often as fits, and once more
those whose hash lies under a threshold.

Thresholds come from histograms.  Words are summed by source, size class and
leading bits of the hash; where the running sum passes the budget lies the
boundary bucket, and only its documents are looked at again, by further bits.
Nothing is sorted.  Each size class gets its own budget, so long and short
documents keep their shares, and the one document left at each class's boundary
is taken or not as brings the source nearest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonal.llm.stored import numbered, stored

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
#: bits of the hash that one histogram tells apart
LEVEL_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """(``source``, ``source_size``, ``target``) from rows with ``source`` and ``size``.

    Sources take the ``weights`` in turn, by code point, null last.
    """
    if share > most:
        raise ValueError("the mix cannot hold more than all sources may give")
    sources = numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), F.asc_nulls_last("source"), "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = stored(sources.select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("cap")), "sources")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    unit, full = 0.0, -1
    while True:  # every pass finds further sources that cannot take their part, or ends
        capped = F.col("cap") <= unit * F.col("weight")
        now = sources.agg(F.count_if(capped), F.sum(F.when(capped, F.col("cap"))), F.sum(F.when(~capped, F.col("weight")))).first()
        if now[0] == full or not now[2]:
            break
        full, unit = now[0], (budget - (now[1] or 0)) / now[2]
    return sources.select("source", "source_size", F.least("cap", unit * F.col("weight")).alias("target"))


def _boundaries(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """(``source``, ``class``, ``edge``, ``edge_size``, ``left``): documents with a hash under
    ``edge`` fit the ``budget`` of their class, and ``left`` words of it stay for those at ``edge``."""
    inside = docs.join(budgets.select(F.col("source").alias("_s"), F.col("class").alias("_c"), F.col("budget").alias("left")),
                       F.col("source").eqNullSafe(F.col("_s")) & (F.col("class") == F.col("_c")))
    inside = inside.select("source", "class", "hash", "size", "left")
    running = Window.partitionBy("source", "class").orderBy("bucket")
    found, shift = None, HASH_BITS
    while True:
        shift -= LEVEL_BITS
        buckets = inside.groupBy("source", "class", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("hash").alias("edge"), F.max("hash").alias("last"), F.first("left").alias("left"))
        passed = buckets.withColumn("sum", F.sum("words").over(running)).where("sum > left and sum - words <= left")
        edges = stored(passed.select("source", "class", "bucket", "edge", "last", F.col("words").alias("edge_size"),
                                     (F.col("left") - F.col("sum") + F.col("words")).alias("left")), "edges")
        single = edges.where("edge = last").select("source", "class", "edge", "edge_size", "left")
        found = single if found is None else found.union(single)
        mixed = edges.where("edge < last").select(F.col("source").alias("_s"), F.col("class").alias("_c"), "bucket", "left")
        if mixed.isEmpty():
            return found
        inside = docs.join(mixed, F.col("source").eqNullSafe(F.col("_s")) & (F.col("class") == F.col("_c"))
                           & (F.shiftright("hash", shift) == F.col("bucket"))).select("source", "class", "hash", "size", "left")


def _take_nearest(edges: DataFrame) -> DataFrame:
    """``edges`` with ``taken``: whether the documents at the edge belong to the mix.

    Going from the largest to the smallest (a source has one for each size class),
    each is taken if the words still wanted hold it; at last the smallest of the
    others, if that leaves fewer words over than are missing.  ``missing`` words stay."""
    start = F.struct(F.sum("left").alias("left"), F.array().cast("array<int>").alias("taken"))

    def take(state, edge):
        return F.struct((state["left"] - edge["edge_size"]).alias("left"), F.array_append(state["taken"], edge["class"]).alias("taken"))

    largest_first = F.sort_array(F.collect_list(F.struct("edge_size", "class", "edge")), asc=False)
    chosen = edges.groupBy("source").agg(largest_first.alias("edges"), start.alias("start"))
    chosen = chosen.withColumn("end", F.aggregate("edges", F.col("start"), lambda s, e: F.when(e["edge_size"] <= s["left"], take(s, e)).otherwise(s)))
    others = F.filter("edges", lambda e: ~F.array_contains("end.taken", e["class"]) & (e["edge_size"] < 2 * F.col("end.left")))
    last = F.array_min(others)
    each = chosen.withColumn("end", F.when(last.isNotNull(), take(F.col("end"), last)).otherwise(F.col("end")))
    each = each.select("source", "end", F.explode("edges").alias("e"))
    return each.select("source", "e.class", "e.edge", F.array_contains("end.taken", F.col("e.class")).alias("edge_taken"), F.col("end.left").alias("missing"))


def _once_more(docs: DataFrame, wanted: DataFrame, passes: int = 2) -> DataFrame:
    """``docs`` with ``again``: whether the mix takes them beyond full rounds.

    ``wanted`` has the ``words`` for each ``source``.  Every size class gives its share;
    what documents larger than a budget leave missing is shared anew among those not taken."""
    out = docs.withColumn("again", F.lit(False))
    for _ in range(passes):
        free = out.where("size > 0 and not again")
        classes = free.groupBy("source", "class").agg(F.sum("size").alias("free"))
        part = wanted.join(classes.groupBy(F.col("source").alias("_s")).agg(F.sum("free").alias("all")), F.col("source").eqNullSafe(F.col("_s")))
        part = part.select("_s", (F.col("words") / F.col("all")).alias("part")).where("part > 0")
        budgets = classes.join(part, F.col("source").eqNullSafe(F.col("_s"))).select("source", "class", (F.col("free") * F.col("part")).alias("budget"))
        edges = stored(_take_nearest(_boundaries(free, stored(budgets, "budgets"))), "edges")
        wanted = edges.groupBy("source").agg(F.first("missing").alias("words"))
        edges = edges.select(F.col("source").alias("_s"), F.col("class").alias("_c"), "edge", "edge_taken")
        under = (F.col("hash") < F.col("edge")) | ((F.col("hash") == F.col("edge")) & F.col("edge_taken"))
        out = out.join(edges, F.col("source").eqNullSafe(F.col("_s")) & (F.col("class") == F.col("_c")), "left").withColumn(
            "again", F.col("again") | F.coalesce(under, F.lit(False))).select(*docs.columns, "again")
    return out


def mix(docs: DataFrame, weights: Sequence[int], share: float, most: float = 2.0, key: str = "doc_id", text: str = "text",
        source: str = "source") -> DataFrame:
    """(``key``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``) for every row of ``docs``.

    ``size`` counts the words of the text (null: 0).  The mix holds ``share`` times
    all words, each source at most ``most`` times its own.  ``copies`` says how often
    the mix takes the document, ``taken`` how many words that makes.  The choice
    hangs on key and text alone: reruns agree, and rows repeated with both alike are
    taken together.  A null source is a source of its own.
    """
    rows = docs.select(
        docs[key].alias("key"), docs[source].alias("source"),
        F.coalesce(F.regexp_count(docs[text], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(docs[key], docs[text]), 64 - HASH_BITS).alias("hash"))
    rows = stored(rows.withColumn("class", F.length(F.bin("size"))), "sizes")
    targets = stored(source_targets(rows, weights, share, most), "targets")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("rounds", rounds)
    chosen = _once_more(rows, targets.select("source", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("words")))
    copies = F.col("rounds") + F.col("again").cast("long")
    out = chosen.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
    return out.select(F.col("key").alias(key), "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.cast("int").alias("copies"))
