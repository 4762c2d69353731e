"""Ratings by word, and stars predicted from text."""

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from revlens.plans import texts
from tests.compare import assert_same


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_word_ratings_match_sql(spark, request, where):
    root = request.getfixturevalue(where)
    assert_same(texts.word_ratings_from_tables(spark, root), root, texts.WORD_RATINGS_SQL)


def test_word_rules(spark):
    rows = [
        (1.0, "Café CAFÉ café good"), (2.0, "good-good, don't \U0001f600x2y"), (5.0, None), (5.0, ""), (5.0, "12 ́ !"),
        (3.0, "q̣́z 中文 naïve"), (3.0, "q̣́z 中文 naïve"), (4.0, "\U0001d400b"),
    ]
    want = {}
    for stars, text in rows:
        low = unicodedata.normalize("NFC", text or "").lower()
        kinds = "".join("L" if unicodedata.category(c)[0] == "L" else "M" if unicodedata.category(c)[0] == "M" else " " for c in low)
        for word in {low[m.start() : m.end()] for m in re.finditer("L[LM]*", kinds)}:
            want.setdefault(word, []).append(stars)
    got = texts.word_ratings(spark.createDataFrame(rows, "stars double, text string")).collect()
    assert {r.word: (r.n_reviews, r.stars) for r in got} == {w: (len(s), sum(s) / len(s)) for w, s in want.items()}


def test_ascii_texts_stay_in_the_jvm(spark):
    plan = spark.createDataFrame([("a",)], "text string").select(texts.distinct_words("text"))._jdf.queryExecution().optimizedPlan().toString()
    sent = re.search(r"composed_texts\((.*?)\)#", plan)[1]
    assert "CASE WHEN NOT (octet_length(text" in sent


def test_stars_from_text(spark, sf01, scratch):
    reviews = spark.read.parquet(f"{sf01}/reviews.parquet")
    path = f"{scratch}/text-model"
    got = texts.text_rating_model(reviews, path).cache()
    rated = texts.rated_texts(reviews)
    assert sorted(r.review_id for r in got.collect()) == sorted(r.review_id for r in rated.filter("held_out").collect())
    mean = rated.filter("NOT held_out").agg(F.avg("stars")).first()[0]
    error = lambda p: F.sqrt(F.avg((F.col("stars") - p) ** 2))
    mine, plain, low, high = got.agg(error(F.col("prediction")), error(F.lit(mean)), F.min("prediction"), F.max("prediction")).first()
    assert mine <= 0.8 * plain and low >= 1 and high <= 5
    # the saved model scores new texts, equal ones alike
    new = spark.createDataFrame([("excellent friendly",), ("excellent friendly",), (None,), ("",)], "text string")
    a, b, none, empty = [r.prediction for r in texts.TextRatingModel.load(spark, path).predict(new).collect()]
    assert a == b and none == empty


def test_a_review_id_is_on_one_side(spark):
    rows = [(str(i % 50), float(i % 5 + 1), f"text {i}") for i in range(200)] + [("x", 1.0, "  \n"), ("y", 1.0, None)]
    both = texts.rated_texts(spark.createDataFrame(rows + rows, "review_id string, stars double, text string"))
    sides = both.groupBy("review_id").agg(F.count_distinct("held_out").alias("sides"), F.count(F.lit(1)).alias("n")).collect()
    assert {r.sides for r in sides} == {1} and sum(r.n for r in sides) == 200
