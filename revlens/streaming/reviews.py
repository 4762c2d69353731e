"""Running reports over reviews arriving as a stream.

Each report is a Structured Streaming aggregation whose state lives in the
query's checkpoint, so a stop and restart neither loses nor double-counts
a row.  Updates go to an epoch-keyed changelog (see
:mod:`revlens.streaming.changelog`); the ``*_result`` readers turn the
changelog into the current report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import contains_text
from revlens.operators.relational import measure_desc_key_asc
from revlens.plans.common import businesses_table
from revlens.sources.files import table_path
from revlens.streaming.changelog import (
    epoch_writer,
    read_last_epoch,
    read_latest_per_key,
    run_folder,
    run_to_end,
)
from revlens.streaming.sources import stream_reviews

YEAR = 2018
K = 10


# ------------------------------------------------------------ streaming plans


def reviews_per_business_updates(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))


def summary_updates(reviews: DataFrame, year: int = YEAR) -> DataFrame:
    """Per (kind, value) row counts; distinct values are the keys of each kind.

    One aggregation serves all five totals: rows and distinct reviews come
    from kind 'review', distinct users and businesses from their kinds, and
    rows of the year from the single key of kind 'year'.
    """
    tagged = reviews.select(
        F.explode(
            F.array(
                F.struct(F.lit("review").alias("kind"), F.col("review_id").alias("value")),
                F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("value")),
                F.struct(F.lit("business").alias("kind"), F.col("business_id").alias("value")),
                F.when(
                    contains_text("date", str(year)),
                    F.struct(F.lit("year").alias("kind"), F.lit("").alias("value")),
                ),
            )
        ).alias("t")
    ).filter(F.col("t").isNotNull())
    return tagged.groupBy(F.col("t.kind").alias("kind"), F.col("t.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )


def leaderboard(reviews: DataFrame, k: int = K) -> DataFrame:
    """Complete-mode top-k: state holds every count, the sink receives k rows."""
    return (
        reviews.groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(*measure_desc_key_asc("n", "business_id"))
        .limit(k)
    )


def city_updates(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Stream-static join to the directory, then running sums per city."""
    joined = reviews.select("business_id", "stars").join(
        businesses.select("business_id", "city"), "business_id", "inner"
    )
    return joined.groupBy("city").agg(F.sum("stars").alias("stars_sum"), F.count(F.lit(1)).alias("n"))


# ------------------------------------------------------------ results


def reviews_per_business_result(spark: SparkSession, out: str) -> DataFrame:
    return read_latest_per_key(spark, out, ["business_id"])


def summary_result(spark: SparkSession, out: str) -> DataFrame:
    counts = read_latest_per_key(spark, out, ["kind", "value"])
    return counts.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "review", F.col("n"))), F.lit(0)).alias("n_rows"),
        F.count_if((F.col("kind") == "review") & F.col("value").isNotNull()).alias("n_review"),
        F.coalesce(F.sum(F.when(F.col("kind") == "year", F.col("n"))), F.lit(0)).alias(f"n_review_{YEAR}"),
        F.count_if((F.col("kind") == "user") & F.col("value").isNotNull()).alias("n_user"),
        F.count_if((F.col("kind") == "business") & F.col("value").isNotNull()).alias("n_business"),
    )


def leaderboard_result(spark: SparkSession, out: str) -> DataFrame:
    return read_last_epoch(spark, out).orderBy(*measure_desc_key_asc("n", "business_id"))


def city_result(spark: SparkSession, out: str) -> DataFrame:
    sums = read_latest_per_key(spark, out, ["city"])
    return sums.select("city", (F.col("stars_sum") / F.col("n")).alias("stars")).orderBy(
        *measure_desc_key_asc("stars", "city")
    )


# ------------------------------------------------------------ runners


def run_update_stream(agg: DataFrame, out: str, checkpoint: str, mode: str = "update"):
    writer = agg.writeStream.outputMode(mode).foreachBatch(epoch_writer(out))
    return run_to_end(writer, checkpoint)


def _run(spark: SparkSession, root: str, name: str, build, mode: str = "update", max_files: int | None = None):
    folder = run_folder(spark, name)
    out, ckpt = f"{folder}/out", f"{folder}/checkpoint"
    stream = stream_reviews(spark, table_path(root, "reviews"), max_files)
    run_update_stream(build(stream), out, ckpt, mode)
    return out


def stream_reviews_per_business_from_tables(spark: SparkSession, root: str) -> DataFrame:
    out = _run(spark, root, "reviews_per_business", reviews_per_business_updates)
    return reviews_per_business_result(spark, out)


def stream_review_summary_from_tables(spark: SparkSession, root: str) -> DataFrame:
    out = _run(spark, root, "review_summary", summary_updates)
    return summary_result(spark, out)


def stream_top_businesses_from_tables(spark: SparkSession, root: str) -> DataFrame:
    out = _run(spark, root, "top_businesses", leaderboard, mode="complete")
    return leaderboard_result(spark, out)


def stream_city_ratings_from_tables(spark: SparkSession, root: str) -> DataFrame:
    businesses = businesses_table(spark, root)
    out = _run(spark, root, "city_ratings", lambda s: city_updates(s, businesses))
    return city_result(spark, out)


STREAM_REVIEW_SUMMARY_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT review_id) AS n_review,
       count(*) FILTER (WHERE contains(date, '2018')) AS n_review_2018,
       count(DISTINCT user_id) AS n_user, count(DISTINCT business_id) AS n_business
FROM reviews
"""
