"""Secret scan: credential patterns and high-entropy strings, as DataFrame expressions only.

Known credential shapes are matched directly.  Other long unbroken strings are
candidates: a window slides over each one, character counts are kept up to date
as a character enters and another leaves, and a string whose windows reach the
entropy expected of random characters of its class is reported.  Parts that an
allow-list explains do not count; the rest of the string still does.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.llm.spans import match_spans

#: kind: (test that most texts fail, pattern, least length, whether that counts group 2 only)
CREDENTIALS = {
    "assign": (
        r"(?i)(?:passw|secret|token|api_?key)[a-z]*[\"']?\x20*[:=]",
        r"((?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)([A-Za-z0-9+/_.=-]+)",
        12,
        True,
    ),
    "access": (r"AKIA", r"AKIA[A-Z0-9]+", 18, False),
    "hex": (r"[0-9a-f]{16}", r"[0-9a-f]{16,}", 16, False),
}
KINDS = [*CREDENTIALS, "entropy"]
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/=_-]{20,}"
#: character class: (pattern of a whole candidate, least entropy in bits of its best window)
CLASSES = {"hex": (r"^[0-9a-fA-F]+$", 3.0), "alphanumeric": (r"^[A-Za-z0-9]+$", 3.7), "encoded": (r"^[A-Za-z0-9+/=_-]+$", 3.8)}
#: parts that look random but are not secrets: dates and repeats at the start, words of samples, the secret key printed in AWS manuals
EXPLAINED = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}|^(.{1,4})\1{4,}|wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"
    r"|(?<![A-Za-z0-9])[A-Za-z0-9]*(?i:example|sample|placeholder)[A-Za-z0-9]*[/+=_-]*"
)
#: what may be left without being a secret: plain words and numbers, UUIDs
ALLOWED = r"^[A-Za-z_=/+-]+$|^[0-9_=/+-]+$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/=_-"
FOUND = "array<struct<start:int,kind:int,end:int>>"


def window_entropy(value: Column, size: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits, over windows of ``size`` characters.

    The fold keeps each character's count and the sum of c*log2(c); a step adds
    the entering character and removes the leaving one.
    """
    weights = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(size + 2)])

    def slot(i: Column) -> Column:
        return F.instr(F.lit(ALPHABET), value.substr(i, F.lit(1)))

    def moved(state: Column, at: Column, by: int) -> Column:
        old = F.element_at(state["counts"], at)
        return F.struct(
            F.transform(state["counts"], lambda c, i: F.when(i + 1 == at, c + by).otherwise(c)).alias("counts"),
            (state["total"] + F.element_at(weights, old + by + 1) - F.element_at(weights, old + 1)).alias("total"),
            state["best"].alias("best"),
        )

    def step(state: Column, i: Column) -> Column:
        # a window's sum falls as its entropy rises, so the least sum is kept
        entered = moved(state, slot(i), 1)
        left = F.when(i > size, moved(entered, slot(i - size), -1)).otherwise(entered)
        return F.struct(left["counts"].alias("counts"), left["total"].alias("total"),
                        F.when(i >= size, F.least(left["best"], left["total"])).otherwise(left["best"]).alias("best"))

    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(float(size * size)).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, step,
                       lambda state: F.lit(math.log2(size)) - state["best"] / size)


def _random_looking(value: Column) -> Column:
    def judge(rest: Column) -> Column:
        bits = F.lit(None).cast("double")
        for pattern, least in reversed(CLASSES.values()):
            bits = F.when(rest.rlike(pattern), F.lit(least)).otherwise(bits)
        return (F.length(rest) >= WINDOW) & ~rest.rlike(ALLOWED) & (window_entropy(rest) >= bits)

    return F.exists(F.array(F.regexp_replace(value, EXPLAINED, "")), judge)


def _at_least(length: int) -> Callable[[Column], Column]:
    return lambda value: F.length(value) >= length


def _findings(text: Column, kind: str, gate: str, spans: Column, accept: Callable[[Column], Column]) -> Column:
    """Accepted matches of one kind; texts that fail ``gate`` are not searched."""
    kept = F.filter(spans, lambda s: accept(s["value"]))
    found = F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))
    return F.when(text.rlike(gate), found).otherwise(F.array()).cast(FOUND)


def secret_spans(text: Column) -> Column:
    """All findings of a text as ``array<struct<start, kind, end>>``, ordered.

    ``kind`` indexes KINDS; positions are code points from 0, end exclusive.
    Findings may overlap each other; an entropy finding is dropped only where a
    credential pattern's finding contains all of it.  Null text has no findings.
    """
    base = F.concat(*[
        _findings(text, kind, gate, match_spans(text, pattern, group), _at_least(length))
        for kind, (gate, pattern, length, group) in CREDENTIALS.items()
    ])
    extra = _findings(text, "entropy", CANDIDATE, match_spans(text, CANDIDATE), _random_looking)
    both = F.struct(base.alias("base"), extra.alias("extra"))
    return F.transform(F.array(both), lambda f: F.array_sort(F.concat(f["base"], F.filter(
        f["extra"], lambda x: ~F.exists(f["base"], lambda b: (b["start"] <= x["start"]) & (x["end"] <= b["end"]))))))[0]


def scan(docs: DataFrame, text: str = "text", spans: str = "secret_spans") -> DataFrame:
    """``docs`` with a column of findings; see :func:`secret_spans`.  Rows, order
    and other columns stay; a column already named ``spans`` is replaced."""
    return docs.withColumn(spans, secret_spans(F.coalesce(docs[text], F.lit(""))))


def as_text(spans: Column) -> Column:
    """Findings as ``kind:start:end``, comma-joined; no findings give empty text."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, text: str = "text", mask: str = "*") -> DataFrame:
    """Overwrite every character of every finding with ``mask``.

    Lengths and all other columns stay; texts without findings, null texts among
    them, are returned as they are.
    """
    found = secret_spans(docs[text])

    def hide(state: Column, span: Column) -> Column:
        start, end = F.greatest(span["start"], state["at"]), F.greatest(span["end"], state["at"])
        return F.struct(
            F.concat(state["out"], docs[text].substr(state["at"] + 1, start - state["at"]),
                     F.repeat(F.lit(mask), end - start)).alias("out"),
            end.alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    hidden = F.aggregate(found, start, hide, lambda s: F.concat(s["out"], docs[text].substr(s["at"] + 1, F.length(docs[text]))))
    return docs.withColumn(text, F.when(docs[text].rlike(_any_gate()), hidden).otherwise(docs[text]))


def _any_gate() -> str:
    return "|".join([*(f"(?:{gate})" for gate, *_ in CREDENTIALS.values()), f"(?:{CANDIDATE})"])
