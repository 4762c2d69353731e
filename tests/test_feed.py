import datetime as dt

import pytest

from revlens.operators.feed import classify_feed
from revlens.plans import feed as FD
from tests.compare import assert_same, spark_rows

CASES = [
    (FD.quarantine_review_feed_from_tables, FD.QUARANTINE_REVIEW_FEED_SQL, False),
    (FD.feed_edit_history_from_tables, FD.FEED_EDIT_HISTORY_SQL, True),
    (FD.ingest_review_feed_from_tables, FD.INGEST_REVIEW_FEED_SQL, False),
    (FD.city_ratings_after_feed_from_tables, FD.CITY_RATINGS_AFTER_FEED_SQL, True),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, fn, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql, ordered=ordered)


# Feed lines made up for the test, one per rule.
LINES = [
    ('{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4, "date": "2019-07-01"}', "valid", None),
    ('{"review_id": "r2", "user_id": "u1", "business_id": "b1", "stars": 4.5, "date": "x", "extra": [1]}', "valid", None),
    ("   ", "blank", None),
    ("", "blank", None),
    ('{"review_id": "r3", "user_id": "u1"', "invalid", "malformed"),
    ('{"review_id": "r3"} {"user_id": "u1"}', "invalid", "malformed"),
    ('[1, 2]', "invalid", "malformed"),
    ('{"review_id": "r4", "user_id": null, "business_id": "b1", "stars": 3, "date": "d"}', "invalid", "missing_field"),
    ('{"review_id": "r4", "user_id": "u", "stars": 3, "date": "d"}', "invalid", "missing_field"),
    ('{"review_id": "", "user_id": "u", "business_id": "b1", "stars": 3, "date": "d"}', "invalid", "missing_field"),
    ('{"review_id": "r5", "user_id": "u", "business_id": "b1", "stars": "3", "date": "d"}', "invalid", "bad_type"),
    ('{"review_id": 5, "user_id": "u", "business_id": "b1", "stars": 3, "date": "d"}', "invalid", "bad_type"),
    ('{"review_id": "r6", "user_id": "u", "business_id": "b1", "stars": 0.0, "date": "d"}', "invalid", "out_of_range"),
    ('{"review_id": "r6", "user_id": "u", "business_id": "b1", "stars": 50, "date": "d"}', "invalid", "out_of_range"),
]


def test_line_rules(spark):
    t = dt.datetime(2019, 7, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(i, 0, t, line) for i, (line, _, _) in enumerate(LINES)],
        "line_id bigint, batch_id bigint, loaded_at timestamp, line string",
    )
    got = {r["line_id"]: (r["kind"], r["reason"]) for r in classify_feed(df).collect()}
    for i, (line, kind, reason) in enumerate(LINES):
        assert got[i] == (kind, reason), line


def test_merge_is_idempotent(spark, sf01):
    from revlens.plans.common import feed_table, reviews_table

    reviews, feed = reviews_table(spark, sf01), feed_table(spark, sf01)
    once = FD.ingest_review_feed(reviews, feed)
    twice = FD.ingest_review_feed(once, feed)
    assert sorted(spark_rows(once), key=repr) == sorted(spark_rows(twice), key=repr)


# Made up for the test: a review, an edit of it, and the first line delivered once more.
REVIEW = '{"review_id": "r1", "user_id": "u", "business_id": "b", "stars": %d, "date": "2019-07-01"}'


def feed_of(spark, *lines):
    day = dt.datetime(2019, 7, 1, tzinfo=dt.timezone.utc)
    rows = [(i, batch, day + dt.timedelta(days=batch), line) for i, batch, line in lines]
    return spark.createDataFrame(rows, "line_id bigint, batch_id bigint, loaded_at timestamp, line string").coalesce(1)


FIRST, EDIT, REPLAY = (1, 0, REVIEW % 2), (2, 1, REVIEW % 5), (3, 2, REVIEW % 2)


def test_a_replay_after_an_edit_changes_nothing(spark, sf001, scratch):
    from revlens.jobs import FeedStore
    from revlens.plans.common import reviews_table
    from revlens.streaming.feed import run_feed_upsert
    from revlens.streaming.sources import stream_feed

    reviews = reviews_table(spark, sf001).limit(0)
    stars = lambda table: [r.stars for r in table.collect()]
    assert stars(FD.ingest_review_feed(reviews, feed_of(spark, FIRST, EDIT, REPLAY))) == [5]

    store = FeedStore(f"{scratch}/replay-store")
    for n in (1, 2, 3):  # the replay comes in a run of its own
        store.ingest(spark, feed_of(spark, *(FIRST, EDIT, REPLAY)[:n]))
    assert stars(store.table(spark, reviews)) == [5]

    folder = f"{scratch}/replay-feed"
    for line in (FIRST, EDIT, REPLAY):  # each run resumes from the checkpoint
        feed_of(spark, line).write.mode("append").parquet(folder)
        handler = run_feed_upsert(stream_feed(spark, folder), f"{scratch}/replay-state", f"{scratch}/replay-checkpoint")
    assert stars(handler.table(spark, reviews)) == [5]


def test_lines_are_parsed_once(spark, sf001):
    plan = FD.ingest_review_feed_from_tables(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # the merge uses the feed twice: to drop old rows and to add new ones
    assert 1 <= plan.count("parseJson") <= 2
