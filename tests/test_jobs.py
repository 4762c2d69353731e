"""Round trips through the file-based jobs with small hand-made inputs."""

import glob
import json
import os
import uuid

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from revlens import jobs
from revlens.plans.common import feed_table, reviews_table
from revlens.plans.feed import INGEST_REVIEW_FEED_SQL, QUARANTINE_REVIEW_FEED_SQL
from tests.compare import assert_same

# Reviews made up for the test: a repeated row (r3), an unlisted business
# (b9), an extra field and a day-first date.
REVIEWS = [
    '{"review_id":"r1","user_id":"u1","business_id":"b1","stars":5.0,"date":"2018-01-05 10:00:00","text":"ignored"}',
    '{"review_id":"r2","user_id":"u1","business_id":"b2","stars":3,"date":"2017-12-31 23:59:59"}',
    '{"review_id":"r3","user_id":"u2","business_id":"b1","stars":4.0,"date":"2018-06-01 08:30:00"}',
    '{"review_id":"r3","user_id":"u2","business_id":"b1","stars":4.0,"date":"2018-06-01 08:30:00"}',
    "",
    '{"review_id":"r4","user_id":"u3","business_id":"b3","stars":4.0,"date":"2019-02-02 12:00:00"}',
    '{"review_id":"r5","user_id":"u3","business_id":"b4","stars":2.0,"date":"31/12/2018"}',
    '{"review_id":"r6","user_id":"u4","business_id":"b9","stars":1.0,"date":"2016-03-03 09:00:00"}',
    '{"review_id":"r7","user_id":"u1","business_id":"b5","stars":5.0,"date":"2015-07-07 19:00:00"}',
]

# Directory rows made up for the test: a case variant, an empty city, a city
# holding a comma and a business without reviews.
BUSINESSES = [
    '{"business_id":"b1","city":"Ashby"}',
    '{"business_id":"b2","city":"Ashby"}',
    '{"business_id":"b3","city":"ashby"}',
    '{"business_id":"b4","city":""}',
    '{"business_id":"b5","city":"Cole, East"}',
    '{"business_id":"b6","city":"Dunmore"}',
]

# Rating lines made up for the test: a repeated edge, a repeated header
# row and a line with an extra field.
RATINGS = [
    "user_id,business_id,stars",
    "u1,bA,5", "u1,bA,2", "u2,bA,4", "u3,bA,3",
    "u2,bB,1", "u3,bB,2", "u4,bB,5",
    "user_id,business_id,stars",
    "u1,bC,4", "u2,bC,4", "u3,bC,4",
    "u4,bD,3", "u5,bD,3,extra", "u6,bE,1",
]


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


@pytest.fixture
def run_dir(scratch):
    d = os.path.join(scratch, "jobs-" + uuid.uuid4().hex)
    os.makedirs(d)
    return d


def _current(folder):
    """The newest committed output version written under ``folder``."""
    done = sorted(d for d in glob.glob(os.path.join(folder, "run=*")) if os.path.exists(os.path.join(d, "_SUCCESS")))
    assert done, folder
    return done[-1]


def _read_json_report(folder):
    folder = _current(folder)
    parts = [p for p in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(p) > 0]
    assert len(parts) == 1
    lines = open(parts[0], encoding="utf-8").read().splitlines()
    assert len(lines) == 1
    return json.loads(lines[0])


def _read_csv(folder):
    folder = _current(folder)
    rows = []
    for p in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        lines = open(p, encoding="utf-8").read().splitlines()
        header, body = lines[0], lines[1:]
        rows.extend(body)
    return header, rows


def test_review_summary_report(spark, run_dir):
    reviews = _write(run_dir, "reviews.json", REVIEWS)
    out = os.path.join(run_dir, "summary")
    jobs.review_summary_job(spark, reviews, out)
    first = _current(out)
    jobs.review_summary_job(spark, reviews, out)  # a rerun supersedes the report
    assert _current(out) != first and os.path.exists(first)  # nothing was deleted
    rep = _read_json_report(out)
    assert rep["n_review"] == 7 and rep["n_review_2018"] == 4
    assert rep["n_user"] == 4 and rep["n_business"] == 6
    assert rep["top10_user"] == [["u1", 3], ["u2", 2], ["u3", 2], ["u4", 1]]
    assert rep["top10_business"] == [["b1", 3], ["b2", 1], ["b3", 1], ["b4", 1], ["b5", 1], ["b9", 1]]


def test_city_ratings_csv(spark, run_dir):
    reviews = _write(run_dir, "reviews.json", REVIEWS)
    businesses = _write(run_dir, "businesses.json", BUSINESSES)
    out = os.path.join(run_dir, "cities")
    jobs.city_ratings_job(spark, reviews, businesses, out)
    header, rows = _read_csv(out)
    assert header == "city,stars"
    assert rows == ['"Cole, East",5.0', "Ashby,4.0", "ashby,4.0", '"",2.0']


def test_repeated_listing_counts_twice(spark, run_dir):
    reviews = _write(run_dir, "reviews.json", REVIEWS)
    businesses = _write(run_dir, "businesses.json", BUSINESSES + ['{"business_id":"b2","city":"Ashby"}'])
    out = os.path.join(run_dir, "cities")
    jobs.city_ratings_job(spark, reviews, businesses, out)
    _, rows = _read_csv(out)
    assert "Ashby,3.8" in rows


def test_compare_layouts_report(spark, run_dir):
    reviews = _write(run_dir, "reviews.json", REVIEWS)
    out = os.path.join(run_dir, "layouts")
    jobs.compare_layouts_job(spark, reviews, out, 4)
    rep = _read_json_report(out)
    assert rep["customized"] == {"n_partition": 4, "n_items": [0, 0, 8, 0]}
    assert sum(rep["default"]["n_items"]) == 8
    assert len(rep["default"]["n_items"]) == rep["default"]["n_partition"]


def test_similar_businesses_csv(spark, run_dir):
    ratings = _write(run_dir, "ratings.csv", RATINGS)
    out = os.path.join(run_dir, "similar")
    jobs.similar_businesses_job(spark, ratings, out)
    header, rows = _read_csv(out)
    assert header == "business_id_1,business_id_2,similarity"
    assert rows == ["bA,bB,0.5", "bA,bC,1.0", "bB,bC,0.5"]


def test_load_ratings_table(spark, run_dir):
    ratings = _write(run_dir, "ratings.csv", RATINGS + ["u7,bF,4\r", "u8,bF,", "u9,bF,4.0"])
    out = os.path.join(run_dir, "ratings_table")
    jobs.load_ratings_job(spark, ratings, out)
    rows = spark.read.parquet(_current(out)).collect()
    assert len(rows) == 16
    by_user = {r["user_id"]: r["stars"] for r in rows if r["business_id"] == "bF"}
    assert by_user == {"u7": 4.0, "u8": None, "u9": 4.0}


@pytest.mark.parametrize(
    "bad",
    [
        '{"review_id":"r8","user_id":"u1","business_id":"b1","stars":"4","date":"2018-01-01"}',
        '{"review_id":"r8","user_id":"u1","business_id":"b1","sta',
    ],
)
def test_malformed_review_fails(spark, run_dir, bad):
    reviews = _write(run_dir, "reviews.json", REVIEWS + [bad])
    with pytest.raises((PySparkException, Py4JJavaError)):
        jobs.review_summary_job(spark, reviews, os.path.join(run_dir, "summary"))


def test_missing_field_fails_naming_it(spark, run_dir):
    reviews = _write(run_dir, "reviews.json", REVIEWS + ['{"review_id":"r8","business_id":"b1","stars":4,"date":"2018"}'])
    with pytest.raises((PySparkException, Py4JJavaError), match="user_id"):
        jobs.review_summary_job(spark, reviews, os.path.join(run_dir, "summary"))


def test_empty_input_gives_zeros(spark, run_dir):
    reviews = _write(run_dir, "reviews.json", [""])
    out = os.path.join(run_dir, "summary")
    jobs.review_summary_job(spark, reviews, out)
    rep = _read_json_report(out)
    assert rep == {"n_review": 0, "n_review_2018": 0, "n_user": 0, "top10_user": [],
                   "n_business": 0, "top10_business": []}


def test_feed_store_reruns_and_resumes(spark, sf01, run_dir):
    store = jobs.FeedStore(os.path.join(run_dir, "store"))
    feed = feed_table(spark, sf01)
    early = feed.filter("batch_id < 90")
    assert store.ingest(spark, early) == 0
    assert store.ingest(spark, early) == 0  # nothing new: no new version
    assert store.ingest(spark, feed) == 1  # only the remaining batches
    assert store.ingest(spark, feed) == 1
    table = store.table(spark, reviews_table(spark, sf01))
    assert_same(table, sf01, INGEST_REVIEW_FEED_SQL)
    assert_same(store.quarantine(spark).select("line_id", "batch_id", "loaded_at", "reason"), sf01,
                QUARANTINE_REVIEW_FEED_SQL)


def test_stream_review_feed_job(spark, sf01, run_dir):
    import shutil

    feed_dir = os.path.join(run_dir, "feed")
    os.makedirs(feed_dir)
    shutil.copy(os.path.join(sf01, "review_feed.parquet"), os.path.join(feed_dir, "part-0.parquet"))
    reviews_json = os.path.join(run_dir, "reviews_json")
    reviews_table(spark, sf01).write.json(reviews_json)
    out = os.path.join(run_dir, "merged")
    jobs.stream_review_feed_job(
        spark, feed_dir, reviews_json, os.path.join(run_dir, "state"), os.path.join(run_dir, "ckpt"), out
    )
    assert_same(spark.read.parquet(_current(out)), sf01, INGEST_REVIEW_FEED_SQL)


def test_ratings_are_split_on_every_comma(spark, run_dir):
    from revlens.sources.files import scan_ratings

    path = _write(run_dir, "ratings.csv", ['"u1,x",bA,4', "u2,bB"])
    rows = [tuple(r) for r in scan_ratings(spark, path).collect()]
    assert rows == [('"u1', 'x"', "bA"), ("u2", "bB", None)]


def test_single_file_csv_keeps_order(spark, run_dir):
    from pyspark.sql import functions as F

    from revlens.sources.sinks import write_ranked_csv

    df = spark.range(0, 500, numPartitions=7).select((F.col("id") * 37 % 500).alias("v"))
    out = os.path.join(run_dir, "one")
    written = write_ranked_csv(df, out, [F.col("v").desc()], single_file=True)
    assert written == _current(out)
    parts = [p for p in glob.glob(os.path.join(written, "part-*.csv"))]
    assert len(parts) == 1
    _, rows = _read_csv(out)
    assert [int(r) for r in rows] == list(range(499, -1, -1))


def test_fit_then_serve_rating_model(spark, run_dir):
    ratings = _write(run_dir, "ratings.csv", RATINGS)
    model = os.path.join(run_dir, "model")
    jobs.fit_rating_model_job(spark, ratings, model)
    pairs = _write(run_dir, "pairs.csv", ["user_id,business_id", "u1,bB", "u9,bA", "u2,bZ"])
    out = os.path.join(run_dir, "predictions")
    jobs.predict_ratings_job(spark, model, pairs, out)
    rows = {(r["user_id"], r["business_id"]): r["prediction"] for r in spark.read.parquet(_current(out)).collect()}
    assert set(rows) == {("u1", "bB"), ("u9", "bA"), ("u2", "bZ")}
    assert all(1.0 <= p <= 5.0 for p in rows.values())
