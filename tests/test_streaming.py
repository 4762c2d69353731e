import os

import pyarrow.parquet as pq
import pytest

from revlens.plans import cities, feed, summary
from revlens.streaming import feed as SF
from revlens.streaming import reviews as SR
from revlens.streaming.reviews import run_update_stream
from revlens.streaming.sources import stream_feed, stream_reviews
from tests.compare import assert_same

CASES = [
    (SR.stream_reviews_per_business_from_tables, summary.REVIEWS_PER_BUSINESS_SQL, False),
    (SR.stream_review_summary_from_tables, SR.STREAM_REVIEW_SUMMARY_SQL, False),
    (SR.stream_top_businesses_from_tables, summary.TOP_BUSINESSES_SQL, True),
    (SR.stream_city_ratings_from_tables, cities.CITY_RATINGS_SQL, True),
    (SF.stream_review_feed_from_tables, feed.INGEST_REVIEW_FEED_SQL, False),
    (SF.stream_city_ratings_from_feed_from_tables, feed.CITY_RATINGS_AFTER_FEED_SQL, True),
    (SF.stream_late_feed_reviews_from_tables, SF.STREAM_LATE_FEED_REVIEWS_SQL, False),
    (SF.stream_feed_batch_counts_from_tables, SF.STREAM_FEED_BATCH_COUNTS_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, fn, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql, ordered=ordered)


def _split(src: str, dst: str, parts: int) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files, in order."""
    table = pq.read_table(src)
    os.makedirs(dst)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def test_feed_upsert_survives_restart(spark, sf01, scratch):
    run = os.path.join(scratch, "feed-restart")
    staged = os.path.join(run, "staged")
    _split(os.path.join(sf01, "review_feed.parquet"), staged, 6)
    source = os.path.join(run, "source")
    os.makedirs(source)
    names = sorted(os.listdir(staged))
    for name in names[:2]:
        os.link(os.path.join(staged, name), os.path.join(source, name))
    state, ckpt = os.path.join(run, "state"), os.path.join(run, "checkpoint")
    SF.run_feed_upsert(stream_feed(spark, source, max_files_per_trigger=1), state, ckpt)
    for name in names[2:]:
        os.link(os.path.join(staged, name), os.path.join(source, name))
    handler = SF.run_feed_upsert(stream_feed(spark, source, max_files_per_trigger=2), state, ckpt)
    reviews = spark.read.parquet(os.path.join(sf01, "reviews.parquet"))
    got = handler.table(spark, reviews)
    assert_same(got, sf01, feed.INGEST_REVIEW_FEED_SQL)
    assert_same(handler.quarantine(spark), sf01, feed.QUARANTINE_REVIEW_FEED_SQL)


def test_counts_survive_restart(spark, sf01, scratch):
    run = os.path.join(scratch, "count-restart")
    staged = os.path.join(run, "staged")
    _split(os.path.join(sf01, "reviews.parquet"), staged, 5)
    source = os.path.join(run, "source")
    os.makedirs(source)
    names = sorted(os.listdir(staged))
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    for cut in (1, 3, 5):
        for name in names[:cut]:
            dst = os.path.join(source, name)
            if not os.path.exists(dst):
                os.link(os.path.join(staged, name), dst)
        stream = stream_reviews(spark, source, max_files_per_trigger=1)
        run_update_stream(SR.summary_updates(stream), out, ckpt)
    assert_same(SR.summary_result(spark, out), sf01, SR.STREAM_REVIEW_SUMMARY_SQL)


def _stage_in_steps(scratch, name, src, parts):
    run = os.path.join(scratch, name)
    staged = os.path.join(run, "staged")
    _split(src, staged, parts)
    source = os.path.join(run, "source")
    os.makedirs(source)
    return run, staged, source, sorted(os.listdir(staged))


@pytest.mark.parametrize(
    "build,mode,result,sql,ordered",
    [
        (SR.reviews_per_business_updates, "update", SR.reviews_per_business_result, summary.REVIEWS_PER_BUSINESS_SQL, False),
        (SR.leaderboard, "complete", SR.leaderboard_result, summary.TOP_BUSINESSES_SQL, True),
    ],
    ids=["reviews_per_business", "top_businesses"],
)
def test_review_streams_survive_restart(spark, sf01, scratch, build, mode, result, sql, ordered):
    run, staged, source, names = _stage_in_steps(
        scratch, f"restart-{build.__name__}", os.path.join(sf01, "reviews.parquet"), 4
    )
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    for cut in (1, 2, 4):
        for name in names[:cut]:
            dst = os.path.join(source, name)
            if not os.path.exists(dst):
                os.link(os.path.join(staged, name), dst)
        run_update_stream(build(stream_reviews(spark, source, max_files_per_trigger=1)), out, ckpt, mode)
    assert_same(result(spark, out), sf01, sql, ordered=ordered)


def test_city_stream_survives_restart(spark, sf01, scratch):
    businesses = spark.read.parquet(os.path.join(sf01, "businesses.parquet"))
    run, staged, source, names = _stage_in_steps(scratch, "restart-city", os.path.join(sf01, "reviews.parquet"), 3)
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    for cut in (1, 3):
        for name in names[:cut]:
            dst = os.path.join(source, name)
            if not os.path.exists(dst):
                os.link(os.path.join(staged, name), dst)
        stream = stream_reviews(spark, source, max_files_per_trigger=1)
        run_update_stream(SR.city_updates(stream, businesses), out, ckpt)
    assert_same(SR.city_result(spark, out), sf01, cities.CITY_RATINGS_SQL, ordered=True)


def test_city_ranking_from_feed_survives_restart(spark, sf01, scratch):
    run, staged, source, names = _stage_in_steps(scratch, "restart-feed-city", os.path.join(sf01, "review_feed.parquet"), 4)
    reviews = spark.read.parquet(os.path.join(sf01, "reviews.parquet"))
    businesses = spark.read.parquet(os.path.join(sf01, "businesses.parquet"))
    state, ckpt = os.path.join(run, "state"), os.path.join(run, "checkpoint")
    for cut in (2, 4):
        for name in names[:cut]:
            dst = os.path.join(source, name)
            if not os.path.exists(dst):
                os.link(os.path.join(staged, name), dst)
        handler = SF.run_feed_upsert(
            stream_feed(spark, source, max_files_per_trigger=1), state, ckpt, businesses=businesses, base=reviews
        )
    assert_same(handler.ranking(spark), sf01, feed.CITY_RATINGS_AFTER_FEED_SQL, ordered=True)


def test_feed_state_before_any_epoch(spark, sf01, scratch):
    reviews = spark.read.parquet(os.path.join(sf01, "reviews.parquet"))
    businesses = spark.read.parquet(os.path.join(sf01, "businesses.parquet"))
    handler = SF.FeedUpsert(os.path.join(scratch, "never-run"), businesses, reviews)
    assert handler.quarantine(spark).count() == 0
    assert handler.table(spark, reviews).count() == reviews.count()
    assert_same(handler.ranking(spark), sf01, cities.CITY_RATINGS_SQL, ordered=True)


def test_feed_reports_survive_restart(spark, sf01, scratch):
    run, staged, source, names = _stage_in_steps(scratch, "restart-feed-reports", os.path.join(sf01, "review_feed.parquet"), 4)
    late_out, late_ckpt = os.path.join(run, "late"), os.path.join(run, "late-ckpt")
    counts_out, counts_ckpt = os.path.join(run, "counts"), os.path.join(run, "counts-ckpt")
    for cut in (1, 4):
        for name in names[:cut]:
            dst = os.path.join(source, name)
            if not os.path.exists(dst):
                os.link(os.path.join(staged, name), dst)
        late = SF.late_reviews(stream_feed(spark, source, max_files_per_trigger=1))
        SF.run_to_end(late.writeStream.format("parquet").option("path", late_out), late_ckpt)
        counts = SF.batch_count_updates(stream_feed(spark, source, max_files_per_trigger=1))
        run_update_stream(counts, counts_out, counts_ckpt)
    assert_same(spark.read.parquet(late_out), sf01, SF.STREAM_LATE_FEED_REVIEWS_SQL)
    assert_same(SF.batch_counts_result(spark, counts_out), sf01, SF.STREAM_FEED_BATCH_COUNTS_SQL)
