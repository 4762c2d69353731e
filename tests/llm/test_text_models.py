"""Classifiers and the language model: held-out accuracy, exact counts and odd rows."""

import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from revlens.llm import language, maxent, quality
from revlens.llm.common import read
from tests.llm.corpus import LONG, corpus

ODD = [None, "", " \n ", "12 34", "word", LONG, "word", "été été"]


def test_quality_on_held_out_labels(spark, sf01):
    scores = quality.score_documents_from_tables(spark, sf01).filter("held_out").join(read(spark, sf01, "labels"), "doc_id")
    right, n = scores.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.97


def test_quality_of_odd_rows(spark):
    docs = corpus(spark, ODD)
    labels = spark.createDataFrame([(3, 0), (4, 1), (5, None), (6, 7)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        rows = quality.score_documents(docs, known).collect()
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert quality.keep_accepted(docs, labels).columns == docs.columns
    assert quality.score_documents(docs.limit(0), labels).collect() == []


def test_language_on_held_out_documents(spark, sf01):
    found = language.predict_languages_from_tables(spark, sf01).filter("held_out").join(read(spark, sf01, "documents"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_language_of_odd_rows(spark):
    rows = {r.doc_id: r for r in language.predict_languages(corpus(spark, ODD)).collect()}
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == {0, 1, 2, 3}
    assert all(0 <= r.score <= 1 for r in rows.values()) and len(rows) == len(ODD)
    nothing = language.predict_languages(corpus(spark, ODD).withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_language_counts_long_texts_in_parts(monkeypatch):
    whole = language.count_ngrams("abc ABC abd ")
    assert dict(zip(*(x.tolist() for x in whole)))[ord("a")] == 3
    monkeypatch.setattr(language, "_CHUNK", 4)
    assert all((a == b).all() for a, b in zip(whole, language.count_ngrams("abc ABC abd ")))


def test_language_model_counts_every_word(spark, sf01, monkeypatch):
    docs = read(spark, sf01, "documents").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-i - 1, t) for i, t in enumerate(ODD)], "doc_id long, text string"))
    monkeypatch.setattr(maxent, "FREQUENT", 100)  # so that most words are looked up by the join
    monkeypatch.setattr(maxent.frequent_words, "__defaults__", (100,))
    got = {r.doc_id: r for r in maxent.score_documents(docs).collect()}
    texts = {r.doc_id: maxent.tokens((r.text or "").encode()) for r in docs.collect()}
    seen = Counter()
    for i, words in texts.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            seen.update(words)
    n = seen.total()
    assert got.keys() == texts.keys()
    for i, words in texts.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in seen for w in words), n)
        assert math.isclose(got[i].base_score, sum(math.log10((seen[w] + 1) / (n + len(seen) + 1)) for w in words), rel_tol=1e-9)
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_without_text(spark):
    assert maxent.score_documents(corpus(spark, []).select("doc_id", "text")).collect() == []
    twice = corpus(spark, [(1, "a b"), (1, "a b"), (None, "a")]).select("doc_id", "text")
    assert sorted(r.n_tokens for r in maxent.score_documents(twice).collect()) == [2, 3, 3]


def test_language_model_tells_word_pairs_apart(spark):
    # made-up words: those of a pair share their ending and are as frequent as each other
    texts = [(i, t) for i, t in enumerate(["red1ab fox1cd", "red2ab fox2cd"] * 40) if zlib.crc32(str(i).encode()) % 7 != 2]
    odd, common = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    docs = corpus(spark, [*texts, (common, "red1ab fox1cd"), (odd, "red1ab fox2cd")]).select("doc_id", "text")
    one, many = ({r.doc_id: r.score for r in maxent.score_documents(d).collect()} for d in (docs.coalesce(1), docs.repartition(5)))
    assert one[common] > one[odd] + 0.5
    # counts come from all texts, wherever they lie
    assert all(math.isclose(one[i], many[i], rel_tol=1e-4) for i in one)


def test_language_model_probabilities_sum_to_one():
    texts = [t.split() + [""] for t in ("a b c d", "a b d", "b c", "c", "", "a b c a b c", "d d d d")]
    words = ["", "a", "b", "c", "d", "unknown"]
    after = [Counter((t[i - n], t[i]) for t in texts for i in range(n, len(t))) for n in (2, 1)]
    after.append(Counter(((["start", *t])[i - 1], t[i - 1], t[i]) for t in texts for i in range(1, len(t))))
    counts = np.array([sum(t.count(w) for t in texts) for w in words])
    for before in ([], ["a"], ["a", "b"], ["a", "b", "c"], ["d", "c", "unknown"], ["b", "c", "a", "b"]):
        runs = [[*before, w] for w in words]
        flat = [(["start", *r], i + 1) for r in runs for i in range(len(r))]
        chunk = maxent._Chunk(np.full(len(runs), len(before) + 1), np.array([words.index(w) for r in runs for w in r]), np.zeros((len(words), 3), np.int64))
        found = [
            np.array([after[1][r[i - 1], r[i]] if i > 1 else sum(t[0] == r[i] for t in texts) for r, i in flat]),
            np.array([after[2][r[max(i - 2, 0)], r[i - 1], r[i]] for r, i in flat]),
            None,
        ]
        p = maxent._corrected(np.full(len(flat), 1 / len(words)), chunk, found, counts, len(texts))
        assert math.isclose(p[len(before) :: len(before) + 1].sum(), 1)


def test_language_model_keeps_repeated_rows(spark):
    texts = [(None, "a b c")] * 3 + [(7, "a b")] * 2 + [(None, None)] * 2
    rows = maxent.score_documents(corpus(spark, texts).select("doc_id", "text")).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in rows) == {(None, 4): 3, (7, 3): 2, (None, 1): 2}
