"""Inputs that must not be read in part, and results worked out by hand.  All rows are made up."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.functions.columns import is_one_json_object, review_year
from revlens.operators.relational import global_rank, project_required
from revlens.plans.cities import city_ratings
from revlens.plans.similarity import load_ratings
from revlens.plans.summary import review_summary, reviewer_retention
from revlens.sources.files import scan_ratings, scan_reviews

REVIEW = '{"review_id":"r1","user_id":"u1","business_id":"b1","stars":5,"date":"2018-01-05"}'
TAILS = [" garbage", REVIEW, "]", "] junk {", "}", ", 1", "]}", '], "v": [1'[:2]]


def lines_file(scratch, *lines):
    path = os.path.join(scratch, f"lines-{uuid.uuid4().hex}")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_one_json_object(spark):
    good = [REVIEW, f"  {REVIEW} ", "{}", '{"a": "]}"}', '{"a": 1, "a": 2}']
    bad = [REVIEW + t for t in TAILS] + [f"[{REVIEW}]", "", "1", "null", '"{}"', REVIEW[:-1], None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(good + bad)], "i int, line string")
    found = {r.i for r in rows.filter(is_one_json_object("line")).collect()}
    assert found == set(range(len(good)))


def test_reading_reviews_fails_on_anything_but_an_object_a_line(spark, scratch):
    assert scan_reviews(spark, lines_file(scratch, REVIEW, "", REVIEW)).count() == 2
    for line in (REVIEW + " garbage", REVIEW + REVIEW, f"[{REVIEW}]", REVIEW.replace("5", '"5"', 1)):
        with pytest.raises(Exception):
            scan_reviews(spark, lines_file(scratch, REVIEW, line)).select("business_id", "stars").collect()


def test_a_join_keeps_the_check_of_required_fields(spark):
    reviews = spark.createDataFrame([("b1", 5.0), (None, 1.0)], "business_id string, stars double")
    businesses = spark.createDataFrame([("b1", "Ashby")], "business_id string, city string")
    with pytest.raises(Exception, match="business_id"):
        city_ratings(project_required(reviews, ["business_id", "stars"]), businesses).collect()


def test_a_batch_in_two_parts_is_applied_whole(spark, scratch):
    rows = [(1, 7, REVIEW), (2, 7, REVIEW.replace("r1", "r2")), (3, 7, "junk")]
    feed = spark.createDataFrame(rows, "line_id long, batch_id long, line string").withColumn("loaded_at", F.lit("2019-07-08").cast("timestamp"))
    for later in (feed, feed.filter("line_id > 1")):  # the whole batch again, or the missing part alone
        store = jobs.FeedStore(os.path.join(scratch, f"store-{uuid.uuid4().hex}"))
        store.ingest(spark, feed.filter("line_id = 1"))
        version = store.ingest(spark, later)
        assert {r.review_id for r in store.delta(spark).collect()} == {"r1", "r2"}
        assert [r.line_id for r in store.quarantine(spark).collect()] == [3]
        assert store.ingest(spark, later) == version


def test_ratings_that_are_no_plain_numbers(spark, scratch):
    path = lines_file(scratch, "user_id,business_id,stars", "u1,b1,4.0", ",b1,NaN", "u2,b1,4d", "u3,b1,inf", "u4,b1,", "u5,b1,4\r")
    rows = load_ratings(scan_ratings(spark, path)).collect()
    assert {(r.user_id, r.stars) for r in rows} == {("u1", 4.0), ("", None), ("u2", None), ("u3", None), ("u4", None), ("u5", 4.0)}


def test_years_of_exact_dates_only(spark):
    dates = ["2018-12-31", "2018-12-31\n", "2018-12-31 23:59:60", "2018-12-31 23:59:59", "31/12/2018"]
    rows = spark.createDataFrame([(d,) for d in dates], "date string").select(review_year("date").alias("y")).collect()
    assert [r.y for r in rows] == [2018, None, None, 2018, 2018]


def test_ranks_are_dense_and_ordered(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("x"), F.col("id").alias("extra"))
    ranked = global_rank(rows, [F.col("x")], 16).checkpoint()
    assert ranked.agg(F.count_distinct("rank"), F.max("rank"), F.sum("extra")).first() == (400_000, 400_000, 399_999 * 200_000)


def test_summary_writes_each_review_once(spark, sf01):
    df = review_summary(spark.read.parquet(f"{sf01}/reviews.parquet"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Expand" not in plan


def test_retention(spark):
    rows = [("a", "2015-01-01"), ("a", "2015-02-01"), ("b", "2015-01-01"), ("b", "2017-01-01"), ("c", "01/01/2017"), ("d", "soon"), (None, "2015-01-01")]
    got = [tuple(r) for r in reviewer_retention(spark.createDataFrame(rows, "user_id string, date string")).collect()]
    assert got == [(2015, 2015, 2, 1.0), (2015, 2016, 0, 0.0), (2015, 2017, 1, 0.5), (2017, 2017, 1, 1.0)]
