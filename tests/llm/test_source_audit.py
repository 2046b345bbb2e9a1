"""The source audit against the same sums in plain Python (made-up documents)."""

from __future__ import annotations

import random
import re
from collections import Counter

from zonal.llm.source_audit import audit

SCHEMA = "doc_id long, text string, lang string, source string, value string, total string"


def _expected(rows, least, top):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
            for _, text, lang, source, *_ in rows]
    out = []
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        frequency = Counter(t for _, _, words in own for t in set(words))
        kept = [t for t, n in frequency.items() if n >= least]

        def shares(texts):
            counts = Counter(t for words in texts for t in words if frequency[t] >= least)
            return counts, {t: 1 + 10 ** 9 * (counts[t] + 5) // (sum(counts.values()) + 5 * len(kept)) for t in kept}

        usual = shares([w for _, _, w in own])[1]
        groups = {s: shares([w for _, source, w in own if source == s]) for s in {d[1] for d in own}}
        for source, (counts, p) in groups.items():
            pairs = [(s, sum(abs(p[t] - q[t]) for t in kept)) for s, (_, q) in groups.items() if s != source]
            more = [(t, p[t] - usual[t]) for t in kept if counts[t] and p[t] > usual[t]]
            for part, items, most in (("pair", pairs, None), ("term", more, top)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
                out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def test_equals_plain_sums(spark, monkeypatch):
    monkeypatch.setattr("zonal.llm.source_audit.CELLS", 20)  # several blocks
    pick = random.Random(5)
    words = ["the", "The", "été", "ÉTÉ", "x1y", "don't", "漢字", " ", "zu", "of", "and", "rare", "Zebra", "12 34", "\x7f"]
    rows = [(i, " ".join(pick.choices(words, range(len(words), 0, -1), k=pick.randint(0, 12))), pick.choice(["en", "en", None, "xx"]),
             pick.choice(["a", "b", "c", None, "é"]), "clash", "clash") for i in range(160)]
    rows += rows[:5] + [(900, None, "en", "only", "", ""), (901, "the " * 3000, "en", "a", "", ""), (902, "few", "fr", "a", "", ""), (903, "few", "fr", "b", "", "")]
    got = audit(spark.createDataFrame(rows, SCHEMA).repartition(4), least_docs=12, top=4)
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows, 12, 4)


def test_no_documents(spark):
    assert audit(spark.createDataFrame([], SCHEMA)).count() == 0
