"""The conversation trie against one built by hand from whole texts (made-up chat turns)."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from zonal.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
RULE = {"base": "conv - conv % 20", "head": "crc32(cast(conv as string)) % 4"}


def _expected(rows):
    turns = {}
    for conv, number, role, text, _ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((number is not None, number or 0, (role or "", text or "")))
    turns = {c: [t[2] for t in sorted(own)] for c, own in turns.items()}
    rebuilt = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(turns.get(c - c % 20, [])[:h] + own[h:])
    nodes = {}
    for c, sequence in rebuilt.items():
        for d in range(len(sequence) + 1):
            nodes.setdefault(sequence[:d], []).append(c)
    out = []
    for node, members in nodes.items():
        under = [n for n in nodes if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(members) if rebuilt[c] == node)
        out.append((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
                    sum(len(n) == len(node) + 1 for n in under), sum(not any(m[:-1] == n for m in under if m) for n in under),
                    sum((len(nodes[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in under if n),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def _rows(seed: int):
    pick = random.Random(seed)
    texts = ["hello there", "", None, "a b  c\td", "été x y", "long " * 300]
    rows = [(c, pick.choice([None, 0, 1, 2, 3]), pick.choice(["user", "assistant", None]), pick.choice(texts), "clash")
            for c in [*range(3, 45), 60, 61] for _ in range(pick.randint(1, 7))]
    rows += rows[:20] + [(None, 0, "user", "belongs nowhere", "clash")]
    rows += [(7, i, "user", f"turn {i % 3}", "clash") for i in range(400)]  # most rows are of one conversation
    return rows + [(c, 0, "system", "same start", "clash") for c in range(100, 140)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_trie_of_whole_texts(spark, seed):
    rows = _rows(seed)
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), **RULE)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _expected(rows)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA), **RULE).count() == 0
