"""Language and quality models on held-out rows, and vector search against brute force (made-up rows)."""

from __future__ import annotations

import random
from unittest import mock

import numpy as np
import pytest

from zonal.llm import anomaly_rules, language_id, quality, samples, vector_search
from zonal.session import ship_package

SYLLABLES = {"aa": ["the", "ing", "er", "and"], "bb": ["eau", "ment", "é", "que"], "cc": ["sch", "ung", "ü", "keit"]}


def _texts(n, seed):
    rnd = random.Random(seed)
    for i in range(n):
        lang = rnd.choice(sorted(SYLLABLES))
        yield " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(rnd.randint(8, 60))), lang


def test_network_gradients_match_differences():
    network = language_id.ByteGru(3, 4)
    network.params = [p.astype(np.float64) for p in network.params]
    random_ = np.random.default_rng(0)
    x, label = random_.integers(0, 5, (6, 7)).astype(np.uint8), random_.integers(0, 3, 7)
    _, gradients = network.gradients(x, label)
    for values, slope in zip(network.params, gradients):
        at = (0, 0) if values.shape[1] < 2 else (1, 1)
        ends = []
        for step in (1e-4, -2e-4):
            values[at] += step
            ends.append(network.gradients(x, label)[0])
        values[at] += 1e-4
        assert (ends[0] - ends[1]) / 2e-4 == pytest.approx(slope[at], abs=1e-4)


def test_languages_of_unseen_texts(spark):
    train = spark.createDataFrame([*_texts(300, 1), (None, "aa"), ("text", None), ("", "bb")], "text string, lang string")
    model = language_id.train(train)
    rows = [(i, t, lang) for i, (t, lang) in enumerate(_texts(200, 2))]
    docs = spark.createDataFrame([*rows, (200, None, "aa"), (201, "", "aa"), (202, "12 + 3", "aa")], "doc_id long, text string, score string")
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows]) > 0.97
    assert [found[i]["lang_pred"] for i in (200, 201, 202)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language_id.keep_languages(docs, model, ["bb"]).count() == sum(r["lang_pred"] == "bb" and r["score"] >= 0.5 for r in found.values())


def test_texts_without_a_clear_language_go(spark):
    model = language_id.train(spark.createDataFrame([*_texts(300, 1)], "text string, lang string"))
    known = spark.createDataFrame([*_texts(300, 6), ("text", None), ("text", "zz")], "text string, lang string")
    least = language_id.clear_score(known, model, lost=0.02)
    mixed = spark.createDataFrame([("the ing er and " * 9 + "schung keitsch ü " * 9,)], "text string")
    assert language_id.keep_languages(known.where("lang < 'd'"), model, model.languages, least).count() >= 0.95 * 300
    assert language_id.keep_languages(mixed, model, model.languages, least).count() == 0
    assert language_id.clear_score(known.where("false"), model) == 0.5


def test_every_example_counts_for_the_clear_score(spark):
    examples = spark.range(20_000).selectExpr("cast(id AS string) AS text", "'a' AS lang")
    model = language_id.LanguageModel(language_id.ByteGru(1), ["a"], 64)

    def scored(docs, *_):
        # one text in a hundred has a low score
        return docs.selectExpr("language", "'a' AS lang_pred", "if(text % 100 = 0, 0.25, 0.75) AS score")

    with mock.patch.object(language_id, "identify", scored):
        assert language_id.clear_score(examples, model, lost=0.00999) == 0.25
        assert language_id.clear_score(examples, model, lost=0.01) == 0.75


def test_anomaly_rules_count_every_labelled_row(spark):
    ship_package(spark)
    columns = [f"{n} + id % 7 AS {c}" for n, c in enumerate(anomaly_rules.STATISTICS, 50)]
    labelled = spark.range(30_000).selectExpr(*columns, "cast(id % 10 > 0 AS int) AS _good")
    learnt = []
    with mock.patch.object(anomaly_rules.IsolationForest, "learn", lambda forest, counts: learnt.append(counts)):
        anomaly_rules.fit(labelled)
    assert set(learnt[0].sum(axis=1)) == {27_000}


def test_copies_do_not_crowd_out_languages(spark):
    rows = [(t, lang) for t, lang in _texts(12, 5) for _ in range(200)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), rows=12)
    assert model.languages == sorted({lang for _, lang in rows})


def test_samples_stay_small(spark):
    rows = spark.range(50_000).selectExpr("id % 25000 AS a", "'x' AS b")
    assert 1000 <= samples.distinct_sample(rows, 1000).count() <= 1800
    assert samples.distinct_sample(rows, 30_000).count() == 25_000


def test_languages_without_examples(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language_id.identify(docs, language_id.train(docs)).first()["lang_pred"] == "und"


def test_quality_of_unseen_documents(spark):
    rows = [(i, t.upper() if i % 5 == 0 else t, f"s{i % 3}", lang, None if i % 7 == 0 else len(t)) for i, (t, lang) in enumerate(_texts(600, 3))]
    schema = "doc_id long, text string, source string, lang string, n_chars long"
    docs = spark.createDataFrame([*rows, (600, None, None, None, None), (601, "", "s0", "aa", 0)], schema)
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    found = {r["doc_id"]: r["accepted"] for r in quality.score(docs, model).collect()}
    assert len(found) == 602
    assert np.mean([found[i] == (i % 5 != 0) for i in range(300, 600)]) > 0.97
    kept = quality.keep_accepted(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(found.values())
    assert quality.train(docs, labels.where("quality = 1")) is None
    assert quality.score(docs, None).where("accepted").count() == 602


def test_nearest_vectors_equal_brute_force(spark):
    random_ = np.random.default_rng(4)
    vectors = random_.normal(size=(300, 20)).astype(np.float32)
    vectors[7] = vectors[0]
    odd = [(300, None), (301, [0.0] * 20), (302, [float("nan")] * 20), (303, [None] * 20), (304, []), (305, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(5, vectors[5].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    exact = vectors.astype(np.float64)
    for block in (50_000, 70):
        got = sorted(tuple(r) for r in vector_search.search(table, "vec_id % 50 = 0", block=block).collect())
        hits = 0
        for query in range(0, 300, 50):
            apart = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
            apart[query] = np.inf
            best = np.lexsort((np.arange(300), apart))[:10]
            mine = [r for r in got if r[0] == query]
            assert [r[1] for r in mine] == list(range(1, 11))
            assert all(r[3] == pytest.approx(apart[r[2]], rel=1e-12) for r in mine)
            hits += len({r[2] for r in mine} & set(best.tolist()))
        assert hits >= 54 and len(got) == 60
    assert vector_search.search(table.where("false"), "true").count() == 0
