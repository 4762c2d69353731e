"""The cleaned review table, and what was known when each review was written.

Histories are running sums over time.  A busy business can hold a large share of
all reviews, so no window runs over all of its rows: sums by day are carried from
day to day, and within a day from moment to moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.columns import review_instant_utc
from revlens.plans.common import reviews_table


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Each distinct review row once: dates as instants, blank texts as null."""
    blank = F.col("text").rlike(r"\A[ \t\r\n]*\z")
    return reviews.select(
        "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
        F.when(~blank, F.col("text")).alias("text"), review_instant_utc("date").alias("written_at"),
    ).distinct()


def load_reviews(reviews: DataFrame) -> DataFrame:
    """The current version of each review: its latest rows, those without a readable date counting as earliest."""
    latest = Window.partitionBy("review_id").orderBy(F.desc_nulls_last("written_at"))
    return clean_reviews(reviews).withColumn("_rank", F.rank().over(latest)).filter("_rank = 1").drop("_rank")


def _known_before(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``key, written_at, {name}_n_reviews, {name}_stars`` of the strictly earlier rows of the key."""
    day = F.floor(F.unix_micros("written_at") / 86_400_000_000).alias("day")
    sums = lambda: (F.sum("n").alias("n"), F.sum("total").alias("total"))
    moments = rows.groupBy(key, day, "written_at").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    earlier = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_day, in_day = Window.partitionBy(key).orderBy("day"), Window.partitionBy(key, "day").orderBy("written_at")
    days = moments.groupBy(key, "day").agg(*sums()).select(key, "day", earlier("n", by_day).alias("n_before"), earlier("total", by_day).alias("total_before"))
    n = F.col("n_before") + earlier("n", in_day)
    total = F.col("total_before") + earlier("total", in_day)
    return moments.join(days, [key, "day"]).select(
        key, "written_at", n.alias(f"{name}_n_reviews"), F.try_divide(total, n).alias(f"{name}_stars")
    )


def review_history_features(reviews: DataFrame) -> DataFrame:
    """For each dated review how often, and how well, its business and its author had been rated before.

    Every version of an edited review counts as a rating.  Rows of the same
    moment don't count for each other, so no later rating leaks into a feature.
    """
    rows = clean_reviews(reviews).filter(F.col("written_at").isNotNull())
    return (
        rows.select("review_id", "user_id", "business_id", "written_at", "stars")
        .join(_known_before(rows, "business_id", "business"), ["business_id", "written_at"])
        .join(_known_before(rows, "user_id", "user"), ["user_id", "written_at"])
        .select("review_id", "user_id", "business_id", "written_at", "stars", "business_n_reviews", "business_stars", "user_n_reviews", "user_stars")
    )


def load_reviews_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_reviews(reviews_table(spark, root))


def review_history_features_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return review_history_features(reviews_table(spark, root))


_CLEAN_REVIEWS = r"""
cleaned AS (
  SELECT DISTINCT review_id, user_id, business_id, stars, useful, funny, cool,
         CASE WHEN NOT regexp_full_match(text, '[ \t\r\n]*') THEN text END AS text,
         timezone('UTC', coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'), try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%d/%m/%Y'))) AS written_at
  FROM reviews)"""

LOAD_REVIEWS_SQL = f"""
WITH {_CLEAN_REVIEWS}
SELECT * EXCLUDE (place) FROM (
  SELECT *, rank() OVER (PARTITION BY review_id ORDER BY written_at DESC NULLS LAST) AS place FROM cleaned)
WHERE place = 1
"""

REVIEW_HISTORY_FEATURES_SQL = f"""
WITH {_CLEAN_REVIEWS}
SELECT review_id, user_id, business_id, written_at, stars,
       count(*) OVER of_business AS business_n_reviews, avg(stars) OVER of_business AS business_stars,
       count(*) OVER of_user AS user_n_reviews, avg(stars) OVER of_user AS user_stars
FROM cleaned WHERE written_at IS NOT NULL
WINDOW of_business AS (PARTITION BY business_id ORDER BY written_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       of_user AS (PARTITION BY user_id ORDER BY written_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
