"""Prefix trie of conversations that start with turns of other conversations.

A conversation's first turns may be those of a base conversation, as when one
opening was continued many times.  Such conversations are never put together.
Every turn stands for an affine map modulo a prime, drawn from its content, and a
sequence of turns for the product of their maps.  Products compose: what the head
of the base gives and what the own turns give are multiplied, and that is the
fingerprint of every prefix.  Prefixes with one fingerprint form a node of the trie;
a node is checked by the references (content digests) of its members' last turns.

Sums over subtrees need no walk through the tree.  Each node belongs to its
smallest member, so what lies under a node is summed over its members alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
#: the product of two numbers below it fits a long
PRIME = 2 ** 31 - 1
#: two independent maps x -> a * x + b
PARTS = ("a", "b", "c", "d")
IDENTITY = (1, 0, 1, 0)
MAP = "struct<a:int,b:int,c:int,d:int>"
#: conversation ids that share a text block while ids are hashed in order
BLOCK = 1000


def product(first, then):
    """The map of a sequence and the one after it; takes numbers and columns alike."""
    a, b, c, d = first
    e, f, g, h = then
    return a * e % PRIME, (b * e + f) % PRIME, c * g % PRIME, (d * g + h) % PRIME


def _inverse(factor: Column) -> Column:
    """Inverse of ``factor`` modulo the prime, by Fermat: its power to PRIME - 2."""
    bits = F.array(*[F.lit(bit == "1") for bit in f"{PRIME - 2:b}"])
    return F.aggregate(bits, F.lit(1).cast("long"), lambda r, bit: F.when(bit, r * r % PRIME * factor % PRIME).otherwise(r * r % PRIME))


def _without(head: tuple) -> tuple:
    """The map that takes ``head`` back."""
    a, b, c, d = head
    a, c = _inverse(a), _inverse(c)
    return a, (PRIME - b) * a % PRIME, c, (PRIME - d) * c % PRIME


def _of(column: str) -> tuple:
    """The map in a column; null is the identity."""
    return tuple(F.coalesce(F.col(column)[p].cast("long"), F.lit(one)) for p, one in zip(PARTS, IDENTITY))


def _packed(parts: tuple) -> Column:
    return F.struct(*[p.alias(name) for p, name in zip(parts, PARTS)]).cast(MAP)


def _turn_map(digest: bytes) -> tuple:
    a, b, c, d = (int.from_bytes(digest[i:i + 8], "little") for i in (0, 8, 16, 24))
    return 1 + a % (PRIME - 1), b % PRIME, 1 + c % (PRIME - 1), d % PRIME


def _running_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, words and maps before and after every turn, counted within one sorted partition."""
    current, place, total, product_now = None, 0, 0, IDENTITY
    shape = pa.struct([(p, pa.int32()) for p in PARTS])
    for batch in batches:
        places, totals, before, after = [], [], [], []
        for conversation, words, digest in zip(*(batch.column(c).to_pylist() for c in ("conv", "words", "turn"))):
            if conversation != current:
                current, place, total, product_now = conversation, 0, 0, IDENTITY
            places.append(place)
            before.append(product_now)
            product_now = product(product_now, _turn_map(digest))
            after.append(product_now)
            place, total = place + 1, total + words
            totals.append(total)
        maps = [pa.StructArray.from_arrays([pa.array([m[i] for m in rows], pa.int32()) for i in range(4)], fields=list(shape))
                for rows in (before, after)]
        yield pa.record_batch([*(batch.column(c) for c in ("part", "conv", "turn", "words")), pa.array(places, pa.int64()),
                               pa.array(totals, pa.int64()), *maps],
                              names=["part", "conv", "turn", "words", "place", "total", "before", "after"])


def ordered_turns(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """(``conv``, ``place``, ``turn``, ``words``, ``total``, ``before``, ``after``): every turn with its
    place in its conversation, the words up to it, and the maps of what comes before it and up to it.

    Turns are sorted over all partitions, so a conversation of any length is spread;
    what it has in earlier partitions is added afterwards, from one row for each partition.
    """
    content = [F.coalesce(turns[c], F.lit("")) for c in (role, text)]
    rows = turns.where(turns[conv].isNotNull()).select(
        turns[conv].cast("long").alias("conv"), turns[turn].alias("number"), content[0].alias("role"), content[1].alias("text"),
        F.monotonically_increasing_id().alias("row"))  # spreads repeated rows
    order = ["conv", F.asc_nulls_first("number"), "role", "text", "row"]
    digest = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    scanned = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("part"), "conv", digest.alias("turn"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    scanned = stored(scanned.mapInArrow(_running_products, f"part int, conv long, turn binary, words long, place long, "
                                        f"total long, before {MAP}, after {MAP}"), "turns")
    last = scanned.groupBy("part").agg(F.max(F.struct("conv", "place", "total", "after")).alias("last")).orderBy("part").collect()
    carried, open_end = [], None
    for part, end in last:
        if open_end:
            carried.append((part, *open_end))
        follows = open_end and open_end[0] == end["conv"]
        count, total, before = open_end[1:] if follows else (0, 0, IDENTITY)
        open_end = end["conv"], count + end["place"] + 1, total + end["total"], product(before, tuple(end["after"]))
    earlier = turns.sparkSession.createDataFrame(carried, f"part int, conv long, count long, sum long, map {MAP}")
    joined = scanned.join(F.broadcast(earlier), ["part", "conv"], "left")  # at most a row for each partition
    return joined.select(
        "conv", (F.col("place") + F.coalesce("count", F.lit(0))).alias("place"), "turn", "words",
        (F.col("total") + F.coalesce("sum", F.lit(0))).alias("total"),
        _packed(product(_of("map"), _of("before"))).alias("before"), _packed(product(_of("map"), _of("after"))).alias("after"))


def _prefixes(turns: DataFrame, base: str, head: str) -> DataFrame:
    """(``conv``, ``depth``, ``node``, ``above``, ``turn``, ``words``, ``total``) for every prefix of every conversation.

    ``node`` and ``above`` are the maps of the prefix with and without its last turn."""
    convs = stored(turns.select("conv").distinct().select("conv", F.expr(base).alias("base"), F.expr(head).cast("long").alias("head")), "conversations")
    asked = convs.where("head > 0").select("conv", "base", F.explode(F.sequence(F.lit(0).cast("long"), F.col("head") - 1)).alias("place"))
    heads = stored(asked.join(turns.withColumnRenamed("conv", "base"), ["base", "place"]).select(
        "conv", (F.col("place") + 1).alias("depth"), F.col("after").alias("node"), F.col("before").alias("above"), "turn", "words", "total"), "heads")
    new = heads.groupBy("conv").agg(F.max(F.struct("depth", "total", "node")).alias("new"))
    old = turns.select("conv", (F.col("place") + 1).alias("head"), F.struct("total", "after").alias("old"))
    # takes what own turns are preceded by back, and puts the base's turns there
    links = convs.join(new, "conv", "left").join(old, ["conv", "head"], "left").select(
        "conv", "head", (F.coalesce("new.depth", F.lit(0)) - F.col("head")).alias("shift"),
        (F.coalesce("new.total", F.lit(0)) - F.coalesce("old.total", F.lit(0))).alias("more"),
        _packed(product(_of("new.node"), _without(_of("old.after")))).alias("link"))
    tails = turns.join(links, "conv").where("place >= head").select(
        "conv", (F.col("place") + 1 + F.col("shift")).alias("depth"), _packed(product(_of("link"), _of("after"))).alias("node"),
        _packed(product(_of("link"), _of("before"))).alias("above"), "turn", "words", (F.col("total") + F.col("more")).alias("total"))
    zero = F.lit(0).cast("long")
    roots = convs.select("conv", zero.alias("depth"), _packed(tuple(map(F.lit, IDENTITY))).alias("node"), F.lit(None).cast(MAP).alias("above"),
                         F.lit(None).cast("binary").alias("turn"), zero.alias("words"), zero.alias("total"))
    return stored(roots.unionByName(heads).unionByName(tails), "prefixes")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the comma-joined texts of each node, which come in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for depth, node, text in zip(*(batch.column(c).to_pylist() for c in ("depth", "node", "ids"))):
            if (depth, node) != current:
                if digest:
                    done.append((*current, digest.hexdigest()))
                current, digest = (depth, node), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.encode())
        yield _hashes(done, batch)
    if digest:
        yield _hashes([(*current, digest.hexdigest())], batch)


def _hashes(done: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    columns = list(zip(*done)) or [[], [], []]
    return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], like.schema.field("node").type), pa.array(columns[2], pa.string())],
                           names=["depth", "node", "ends_sha256"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """(``depth``, ``node``, ``ends_sha256``) over the ascending ids of the conversations in ``ends``.

    A digest needs its ids in order, one after the other.  They are joined to texts of
    neighbouring ids first; the task that hashes a node holds one such text at a time."""
    blocks = ends.groupBy("depth", "node", F.floor(F.col("conv") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list("conv")).alias("ids"))
    texts = blocks.select("depth", "node", "block", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    ordered = texts.repartition("depth", "node").sortWithinPartitions("depth", "node", "block").select("depth", "node", "ids")
    return ordered.mapInArrow(_hash_ids, f"depth long, node {MAP}, ends_sha256 string")


def prefix_trie(turns: DataFrame, base: str = "conv", head: str = "0", conv: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """One row for every distinct beginning of the rebuilt conversations of ``turns``.

    ``base`` and ``head`` are SQL over ``conv``, the id: a conversation is rebuilt from
    the first ``head`` turns of ``base`` (all, if that has fewer) and its own turns after
    its first ``head``.  Returns (``conv``, ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens``, ``ends_sha256``): the node's smallest
    conversation and number of turns, its parent's smallest conversation, the
    conversations that start with it, its next turns, the nodes without such under it,
    the words that storing shared turns once saves under it, and a digest of the ids of
    conversations that end there.

    Turns are ordered by ``turn``, null first, then by role and text.  Null roles and texts
    are empty; rows without a conversation id belong to none.  Without rows there is no node.
    """
    prefixes = _prefixes(ordered_turns(turns, conv, turn, role, text), base, head)
    nodes = stored(prefixes.groupBy("depth", "node").agg(
        F.min("conv").alias("first_conv"), F.count("*").alias("n_convs"), F.first("above").alias("above"), F.first("words").alias("words"),
        F.min("turn").alias("turn"), F.max("turn").alias("other_turn")), "nodes")
    if not nodes.where("turn != other_turn").isEmpty():
        raise ArithmeticError("two different beginnings have one fingerprint")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum("n_convs").alias("going_on"))
    nodes = nodes.join(children, ["depth", "node"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    # the nodes that a conversation is the smallest member of are the last ones on its path
    own = nodes.groupBy(F.col("first_conv").alias("conv")).agg(
        F.sum("words").alias("own_words"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    whole = prefixes.groupBy("conv").agg(F.max("depth").alias("length"), F.max("total").alias("all_words")).join(own, "conv", "left")
    whole = whole.select("conv", "length", (F.col("all_words") - F.coalesce("own_words", F.lit(0))).alias("shared_words"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    members = prefixes.select("conv", "depth", "node", (F.col("total") - F.col("words")).alias("words_before")).join(whole, "conv")
    sums = members.groupBy("depth", "node").agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.col("shared_words") - F.col("words_before"), F.lit(0))).alias("saved_tokens"))
    ends = ends_digests(members.where("depth = length").select("depth", "node", "conv"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("above"), F.col("first_conv").alias("parent_conv_id"))
    full = nodes.join(sums, ["depth", "node"]).join(ends, ["depth", "node"], "left").join(parents, ["depth", "above"], "left")
    none = F.lit(hashlib.sha256().hexdigest())
    return full.select(F.col("first_conv").alias(conv), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                       F.coalesce("ends_sha256", none).alias("ends_sha256"))
