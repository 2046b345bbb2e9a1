"""License scan: ordered signature rules over texts, as DataFrame expressions only.

Texts are reduced to lower-case words first, so case, punctuation and line
breaks never matter.  Few texts mention a license at all; a keyword test keeps
the others out of the rules, and each rule runs only where one of its own
keywords stands.  Where detections nest, the one of higher priority speaks for the place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.llm.license_sentences import SENTENCES, keyword
from zonal.llm.spans import match_spans

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: a word of lower-cased text, and of text in either case
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
ANY_CASE_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
APART = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: phrases counted wherever their words stand side by side
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: license: (keywords, one of which every match holds, name as a pattern over space-joined words, versions in use)
FAMILIES = {
    "agpl": ("affero", "(?:gnu )?affero general public licen[sc]e", ("1 0", "3 0", "3")),
    "lgpl": ("lesser", "(?:gnu )?lesser general public licen[sc]e", ("2 1", "3 0", "3")),
    "lgpl-library": ("library", "(?:gnu )?library general public licen[sc]e", ("2 0", "2")),
    "gpl": ("gnu", "gnu (?:general public licen[sc]e|gpl)", ("1", "2 0", "2", "3 0", "3")),
    "gfdl": ("documentation", "(?:gnu )?free documentation licen[sc]e", ("1 1", "1 2", "1 3")),
    "apache": ("apache", "apache(?: software)? licen[sc]e", ("1 0", "1 1", "2 0", "2")),
    "mit": ("mit", "mit licen[sc]e", ()),
    "bsd": ("bsd", "(?:(?:2|3|4|two|three|four) clause )?bsd(?: (?:2|3|4) clause)? licen[sc]e", ()),
    "isc": ("isc", "isc licen[sc]e", ()),
    "zlib": ("zlib", "zlib(?: libpng)? licen[sc]e", ()),
    "mpl": ("mozilla", "mozilla public licen[sc]e", ("1 0", "1 1", "2 0")),
    "epl": ("eclipse", "eclipse public licen[sc]e", ("1 0", "2 0")),
    "cpl": ("common", "common public licen[sc]e", ("1 0",)),
    "cddl": ("distribution|cddl", "(?:common development and distribution licen[sc]e|cddl)", ("1 0", "1 1")),
    "eupl": ("union|eupl", "(?:european union public licen[sc]e|eupl)", ("1 0", "1 1", "1 2")),
    "artistic": ("artistic", "artistic licen[sc]e", ("1 0", "2 0")),
    "boost": ("boost", "boost software licen[sc]e", ("1 0",)),
    "unlicense": ("unlicense", "(?:the )?unlicense", ()),
    "wtfpl": ("wtfpl", "wtfpl", ("1", "2")),
    "openssl": ("openssl", "openssl licen[sc]e", ()),
    "php": ("php", "php licen[sc]e", ("3 0", "3 01")),
    "python": ("python", "python(?: software foundation)? licen[sc]e", ("2 0", "2")),
    "postgresql": ("postgresql", "postgresql licen[sc]e", ()),
    "ofl": ("font", "(?:sil )?open font licen[sc]e", ("1 0", "1 1")),
    "odbl": ("database", "open database licen[sc]e", ("1 0",)),
    "public-domain": ("domain", "(?:dedicated to|in|into) the public domain", ()),
    "cc0": ("cc0", "cc0", ("1 0",)),
    "cc-by-nc-sa": ("cc", "cc by nc sa", ("2 0", "2 5", "3 0", "4 0")),
    "cc-by-nc-nd": ("cc", "cc by nc nd", ("2 0", "2 5", "3 0", "4 0")),
    "cc-by-nc": ("cc", "cc by nc", ("2 0", "2 5", "3 0", "4 0")),
    "cc-by-sa": ("cc", "cc by sa", ("2 0", "2 5", "3 0", "4 0")),
    "cc-by-nd": ("cc", "cc by nd", ("2 0", "2 5", "3 0", "4 0")),
    "cc-by": ("cc", "cc by", ("2 0", "2 5", "3 0", "4 0")),
    "cc": ("commons", "creative commons attribution(?: (?:noncommercial|non commercial|sharealike|share alike|noderivs))*", (
        "2 0", "2 5", "3 0", "4 0")),
    "proprietary": ("rights", "all rights reserved", ()),
}
GRANT = (r"(?:licensed|released|distributed|available|published|covered|provided|redistribute(?: it)?(?: and or modify it)?) "
         r"(?:(?:under|by|as|with) )+(?:the )?(?:terms (?:and conditions )?(?:of )?)?(?:the )?")
#: form of a detection: (pattern around the name, confidence), best first; {v} is a version
FORMS = (
    (GRANT + "{name}(?: version| v)? {v}", 1.0),
    (GRANT + "{name}", 0.9),
    ("(?:spdx )?licen[sc]e(?: identifier)? {name}(?: version| v)? {v}", 0.9),
    ("{name}(?: version| v)? {v}", 0.8),
    ("{name}", 0.6),
)
#: short names that count only in an SPDX identifier; those of other licenses are part of FAMILIES
SHORT = {
    "agpl": "agpl", "lgpl": "lgpl", "lgpl-library": "lgpl", "gpl": "gpl", "gfdl": "gfdl", "apache": "apache", "mit": "mit",
    "bsd": "bsd|0bsd", "isc": "isc", "zlib": "zlib", "mpl": "mpl", "epl": "epl", "cpl": "cpl", "artistic": "artistic",
    "boost": "bsl", "openssl": "openssl", "php": "php", "python": "python|psf", "postgresql": "postgresql", "ofl": "ofl",
    "odbl": "odbl",
}
#: what stands before a short name: the tag, and up to three other licenses of the same expression
#: (written out, as look-behinds take no nested repeats)
OTHER = "[0-9a-z]{1,20} " + "(?:[0-9a-z]{1,20} " * 5 + ")?" * 5 + "(?:or|and|with) "
TAG = "spdx licen[sc]e identifier " + f"(?:{OTHER})?" * 3
RULE = "array<struct<priority:int,label:string,keywords:array<string>,pattern:string,score:double>>"
SPOT = "array<struct<start:int,end:int,priority:int,label:string,score:double>>"
#: every finding holds one of these, or "cc" and "by" side by side
HINTS = ("licen", "gpl", "cc0", "cddl", "eupl", "wtfpl", "domain", "reserved", "commons",
         "software", "copyright", "permission", "distribut", "derivative", "reproduced", "unauthorized", "functionality", "retain")


def signature_rules() -> list[tuple[int, str, list[str], str, float]]:
    """(priority, label, keywords, pattern, confidence), best priority first.

    A rule names the license's version where its form has one; longer names come
    before the shorter ones that they contain, as FAMILIES lists them.  Sentences of
    license texts come last: names inside them keep their own labels.
    """
    rules = []

    def add(license_name: str, version: str, keywords: str, pattern: str, score: float) -> None:
        label = license_name + (f"-{version.replace(' ', '.')}" if version else "")
        rules.append((len(rules), label, keywords.split("|"), f"(?<= )(?:{pattern})(?= )", score))

    for form, score in FORMS:
        for license_name, (keywords, name, versions) in FAMILIES.items():
            for version in versions if "{v}" in form else ("",):
                add(license_name, version, keywords, form.replace("{name}", name).replace("{v}", version), score)
    for versioned in (True, False):
        for license_name, short in SHORT.items():
            for version in FAMILIES[license_name][2] if versioned else ("",):
                name = f"(?:{short}) {version}".rstrip()
                add(license_name, version, short, f"{name}(?<={TAG}{name})", 0.9)
    for license_name, sentences in SENTENCES.items():
        for sentence in sentences:
            add(license_name, "", keyword(sentence), sentence, 0.95)
    return rules


def _may_mention(text: Column) -> Column:
    """Keyword test that keeps nearly all texts out of the rules."""
    lowered = F.lower(text)
    hit = lowered.contains("cc") & lowered.rlike("cc[^0-9a-z]+by")
    for hint in HINTS:
        hit = hit | lowered.contains(hint)
    return hit


def _phrase(words: Column, text: Column, phrase: str) -> Column:
    """Places of ``phrase`` in lower-cased ``text``: their count, first and last start in words."""
    each = phrase.split(" ")
    parts = F.split(text, f"(?<!{WORD[:-1]}){APART.join(each)}(?!{WORD[:-1]})", -1)
    return F.transform(F.array(parts), lambda p: F.struct(
        F.lit(PHRASES[phrase]).alias("label"),
        (F.size(p) - 1).cast("long").alias("n"),
        F.regexp_count(p[0], F.lit(WORD)).cast("long").alias("first"),
        (words - F.regexp_count(F.element_at(p, -1), F.lit(WORD)) - len(each)).cast("long").alias("last")))[0]


def _detections(text: Column) -> Column:
    """Rule matches in lower-cased ``text`` that no better-placed match contains."""
    signatures = signature_rules()
    rules = F.array(*[F.struct(*map(F.lit, r)) for r in signatures]).cast(RULE)
    keywords = F.array(*[F.lit(k) for k in sorted({k for _, _, words, *_ in signatures for k in words})])
    all_words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))

    def matches(words: Column) -> Column:
        present = F.array_intersect(words, keywords)
        line = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        return F.transform(F.array(F.struct(present.alias("present"), line.alias("line"))), lambda t: F.flatten(F.transform(
            F.filter(rules, lambda r: F.arrays_overlap(t["present"], r["keywords"])),
            lambda r: F.transform(match_spans(t["line"], r["pattern"]), lambda s: F.struct(
                s["start"].alias("start"), s["end"].alias("end"), r["priority"].alias("priority"),
                r["label"].alias("label"), r["score"].alias("score"))))).cast(SPOT))[0]

    def outermost(spots: Column) -> Column:
        return F.filter(spots, lambda x: ~F.exists(spots, lambda y: (y["priority"] < x["priority"])
                                                   & (y["start"] <= x["start"]) & (x["end"] <= y["end"])))

    found = F.transform(F.array(all_words), matches)
    return F.transform(found, outermost)[0]


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License mentions of every text, one row per input row.

    ``n_words`` words in all; ``n_base`` places of PHRASES, ``first_word`` and
    ``last_word`` their smallest and largest start (words from 0, null without
    any), ``base_labels`` their licenses; ``labels`` adds those of the signature
    rules; ``score`` is the best confidence, 0 without a finding.  Labels are
    distinct, sorted and comma-joined.  A null text counts as empty.  Other
    columns of ``docs`` are left out.
    """
    body = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(docs[key].alias(key), body.alias("_text"),
                       F.regexp_count(body, F.lit(ANY_CASE_WORD)).cast("long").alias("n_words"))
    lowered = F.translate(F.col("_text"), UPPER, LOWER)

    def findings(text: Column) -> Column:
        base = F.filter(F.array(*[_phrase(F.col("n_words"), text, p) for p in PHRASES]), lambda p: p["n"] > 0)
        return F.struct(base.alias("base"), _detections(text).alias("rules"))

    found = F.when(_may_mention(F.col("_text")), F.transform(F.array(lowered), findings)[0])
    rows = rows.select(key, "n_words", found.alias("f"))
    base, rules = F.col("f.base"), F.col("f.rules")
    base_labels = F.coalesce(F.array_sort(F.array_distinct(base["label"])), F.array().cast("array<string>"))
    rule_labels = F.coalesce(rules["label"], F.array().cast("array<string>"))
    return rows.select(
        key,
        "n_words",
        F.coalesce(F.aggregate(base["n"], F.lit(0).cast("long"), lambda a, n: a + n), F.lit(0).cast("long")).alias("n_base"),
        F.array_min(base["first"]).alias("first_word"),
        F.array_max(base["last"]).alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base_labels, rule_labels))), ",").alias("labels"),
        F.coalesce(F.greatest(F.array_max(rules["score"]), F.when(F.size(base) > 0, 0.5)), F.lit(0.0)).alias("score"),
    )
