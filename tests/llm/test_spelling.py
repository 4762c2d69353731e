"""Spelling variants against a version that compares every pair of words."""

import random
import re
from collections import Counter

from revlens.llm.common import stored
from revlens.llm.spelling import follow_forms, near_pairs, near_words, spelling_variants
from tests.llm.corpus import LONG, corpus


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def slow_variants(texts, min_chars, min_count):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = {w: c for w, c in counts.items() if len(w) >= min_chars and c >= min_count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(700)}
    text = " ".join(rng.choices(sorted(words), weights=[1 / (i + 1) for i in range(len(words))], k=9000))
    texts = [text, text.upper(), None, "", "12 - ?", LONG, "Zürich zürich ZÜRICH zurich", "ÀBCDEF àbcdef", "same same", "same same", "x" * 5000 + " " + "x" * 4999]
    got = spelling_variants(corpus(spark, texts), min_chars=4, min_count=1)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == slow_variants(texts, 4, 1)
    rare = spelling_variants(corpus(spark, texts))
    assert {tuple(r) for r in rare.collect()} == slow_variants(texts, 5, 3)


def test_equals_prefer_the_first_word(spark):
    texts = ["hauses hauser " * 4 + "hause " * 3 + "haused"] * 2
    got = {r.word: (r.form, r.root) for r in spelling_variants(corpus(spark, texts), min_count=1).collect()}
    assert got["haused"] == ("hauser", "hauser") and got["hause"] == (None, "hause")


def test_no_words(spark):
    assert spelling_variants(corpus(spark, [])).collect() == []
    assert spelling_variants(corpus(spark, [None, "", "a b"])).collect() == []


def test_long_chains_reach_their_end(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(40)], "word string, form string")
    assert {tuple(r) for r in follow_forms(forms).collect()} == {(f"w{i}", "w40") for i in range(40)}


def test_many_words_with_one_chunk(spark):
    words = ["inter" + a + b + c for a in "abcdefgh" for b in "abcdefgh" for c in "abcdefgh"]
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    near = near_words(rows).groupBy("word").count().collect()
    assert len(near) == len(words) and {r["count"] for r in near} == {21}


def test_near_words_do_not_pass_through_the_driver(spark, capsys):
    words = stored(spark.createDataFrame([("letter", 9), ("leter", 3)], "word string, n long"))
    near_pairs(words).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
