"""Activity counts and leaderboards over the review dump.

Distinct counts are exact.  Leaderboards count review rows (repeats and
edited copies included) and break ties by id in code-point order, so the
result does not depend on how the input is partitioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import contains_text, review_year
from revlens.operators.relational import (
    count_by_key,
    filter_contains,
    fold_top_list,
    mean_by_key,
    project_required,
    top_k,
    top_k_per_group,
)
from revlens.plans.common import reviews_table
from revlens.sources.schemas import REQUIRED_REVIEW_FIELDS

DEFAULT_YEAR = 2018
DEFAULT_K = 10


# ---------------------------------------------------------------- frame level


def count_reviews(reviews: DataFrame) -> DataFrame:
    """``n_review``: distinct review ids (exact and edited repeats count once)."""
    return reviews.agg(F.count_distinct("review_id").alias("n_review"))


def count_reviews_in_year(reviews: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows whose date text contains the year, by substring (no date parsing)."""
    return reviews.agg(F.count_if(contains_text("date", str(year))).alias(f"n_review_{year}"))


def count_users(reviews: DataFrame) -> DataFrame:
    """``n_user``: distinct reviewers."""
    return reviews.agg(F.count_distinct("user_id").alias("n_user"))


def count_businesses(reviews: DataFrame) -> DataFrame:
    """``n_business``: distinct reviewed business ids (the directory plays no part)."""
    return reviews.agg(F.count_distinct("business_id").alias("n_business"))


def reviews_per_business(reviews: DataFrame) -> DataFrame:
    return count_by_key(reviews, "business_id")


def reviews_per_user(reviews: DataFrame) -> DataFrame:
    return count_by_key(reviews, "user_id")


def top_users(reviews: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` users with most review rows; ties at the cut go to the smaller id."""
    return top_k(reviews_per_user(reviews), "n", "user_id", k)


def top_businesses(reviews: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` businesses with most review rows; ties at the cut go to the smaller id."""
    return top_k(reviews_per_business(reviews), "n", "business_id", k)


def mean_stars_per_business(reviews: DataFrame) -> DataFrame:
    return mean_by_key(reviews, "business_id", "stars")


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """The five needed review fields, failing with the field's name on a null."""
    return project_required(reviews, REQUIRED_REVIEW_FIELDS)


def reviews_in_year(reviews: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Review rows whose date text contains the year."""
    return filter_contains(reviews, "date", str(year)).select(*REQUIRED_REVIEW_FIELDS)


def review_summary(reviews: DataFrame, year: int = DEFAULT_YEAR, k: int = DEFAULT_K) -> DataFrame:
    """One-row activity report.

    Rows per user give both the number of users and the busiest ones, and
    likewise for businesses, so review ids are the only other distinct count and
    no row is written more than once for each.  The parts are one row each.
    """
    per_user, per_business = reviews_per_user(reviews), reviews_per_business(reviews)
    counts = reviews.agg(
        F.count_distinct("review_id").alias("n_review"), F.count_if(contains_text("date", str(year))).alias(f"n_review_{year}")
    )
    parts = [
        counts,
        per_user.agg(F.count("user_id").alias("n_user")),
        top_k(per_user, "n", "user_id", k).agg(fold_top_list("user_id").alias(f"top{k}_user")),
        per_business.agg(F.count("business_id").alias("n_business")),
        top_k(per_business, "n", "business_id", k).agg(fold_top_list("business_id").alias(f"top{k}_business")),
    ]
    return reduce(DataFrame.crossJoin, parts).select(
        "n_review", f"n_review_{year}", "n_user", f"top{k}_user", "n_business", f"top{k}_business"
    )


def business_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per business: rows, distinct reviewers, mean / min / max stars."""
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("stars").alias("stars_mean"),
        F.min("stars").alias("stars_min"),
        F.max("stars").alias("stars_max"),
    )


def user_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per reviewer: rows, distinct businesses reviewed, mean stars given."""
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.avg("stars").alias("stars_mean"),
    )


def star_histogram_per_business(reviews: DataFrame) -> DataFrame:
    """Review rows per (business, star value) that occurs."""
    return reviews.groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("n"))


def yearly_review_counts(reviews: DataFrame) -> DataFrame:
    """Rows and distinct reviews per calendar year of the parsed date (null year last)."""
    return (
        reviews.select(review_year("date").alias("year"), "review_id")
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("review_id").alias("n_reviews"))
        .orderBy(F.col("year").asc_nulls_last())
    )


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Of the reviewers who started in a year, how many were active in each later year.

    Every year up to the latest one is listed, those without activity too; rows
    whose date has no known spelling are left out.
    """
    active = reviews.select("user_id", review_year("date").alias("year")).dropna().distinct()
    cohorts = active.groupBy("user_id").agg(F.min("year").alias("cohort_year"))
    seen = active.join(cohorts, "user_id").groupBy("cohort_year", "year").agg(F.count(F.lit(1)).alias("n_users"))
    # from here on a row for each pair of years
    sizes = seen.filter("cohort_year = year").select("cohort_year", F.col("n_users").alias("size"))
    years = sizes.crossJoin(seen.agg(F.max("year").alias("last"))).select(
        "cohort_year", "size", F.explode(F.sequence("cohort_year", "last")).alias("year")
    )
    return (
        years.join(seen, ["cohort_year", "year"], "left")
        .select("cohort_year", "year", F.coalesce("n_users", F.lit(0)).alias("n_users"), "size")
        .select("cohort_year", "year", "n_users", (F.col("n_users") / F.col("size")).alias("share"))
        .orderBy("cohort_year", "year")
    )


def reviewer_retention_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return reviewer_retention(reviews_table(spark, root))


def top_users_per_year(reviews: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most active reviewers of each parsed year, ranked 1..k."""
    per_user = (
        reviews.select(review_year("date").alias("year"), "user_id")
        .filter(F.col("year").isNotNull())
        .groupBy("year", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_k_per_group(per_user, ["year"], "n", "user_id", k).select(
        "year", F.col("rank").cast("int").alias("rank"), "user_id", "n"
    )


# ---------------------------------------------------------------- table level


def count_reviews_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return count_reviews(reviews_table(spark, root))


def count_reviews_in_year_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return count_reviews_in_year(reviews_table(spark, root))


def count_users_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return count_users(reviews_table(spark, root))


def count_businesses_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return count_businesses(reviews_table(spark, root))


def reviews_per_business_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return reviews_per_business(reviews_table(spark, root))


def reviews_per_user_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return reviews_per_user(reviews_table(spark, root))


def top_users_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return top_users(reviews_table(spark, root))


def top_businesses_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return top_businesses(reviews_table(spark, root))


def mean_stars_per_business_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return mean_stars_per_business(reviews_table(spark, root))


def validate_reviews_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return validate_reviews(reviews_table(spark, root))


def reviews_in_year_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return reviews_in_year(reviews_table(spark, root))


def review_summary_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return review_summary(reviews_table(spark, root))


def business_rating_summary_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return business_rating_summary(reviews_table(spark, root))


def user_rating_summary_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return user_rating_summary(reviews_table(spark, root))


def star_histogram_per_business_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return star_histogram_per_business(reviews_table(spark, root))


def yearly_review_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return yearly_review_counts(reviews_table(spark, root))


def top_users_per_year_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return top_users_per_year(reviews_table(spark, root))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named reviews, businesses, ratings and
# review_feed; tests compare each job with its statement.

COUNT_REVIEWS_SQL = "SELECT count(DISTINCT review_id) AS n_review FROM reviews"

COUNT_REVIEWS_IN_YEAR_SQL = (
    "SELECT count(*) FILTER (WHERE contains(date, '2018')) AS n_review_2018 FROM reviews"
)

COUNT_USERS_SQL = "SELECT count(DISTINCT user_id) AS n_user FROM reviews"

COUNT_BUSINESSES_SQL = "SELECT count(DISTINCT business_id) AS n_business FROM reviews"

REVIEWS_PER_BUSINESS_SQL = "SELECT business_id, count(*) AS n FROM reviews GROUP BY business_id"

REVIEWS_PER_USER_SQL = "SELECT user_id, count(*) AS n FROM reviews GROUP BY user_id"

TOP_USERS_SQL = """
SELECT user_id, count(*) AS n FROM reviews GROUP BY user_id
ORDER BY n DESC, user_id LIMIT 10
"""

TOP_BUSINESSES_SQL = """
SELECT business_id, count(*) AS n FROM reviews GROUP BY business_id
ORDER BY n DESC, business_id LIMIT 10
"""

MEAN_STARS_PER_BUSINESS_SQL = (
    "SELECT business_id, avg(stars) AS stars FROM reviews GROUP BY business_id"
)

VALIDATE_REVIEWS_SQL = "SELECT review_id, user_id, business_id, stars, date FROM reviews"

REVIEWS_IN_YEAR_SQL = """
SELECT review_id, user_id, business_id, stars, date FROM reviews WHERE contains(date, '2018')
"""

REVIEW_SUMMARY_SQL = """
WITH u AS (
  SELECT user_id AS id, count(*) AS n FROM reviews GROUP BY user_id
  ORDER BY n DESC, id LIMIT 10),
b AS (
  SELECT business_id AS id, count(*) AS n FROM reviews GROUP BY business_id
  ORDER BY n DESC, id LIMIT 10)
SELECT
  (SELECT count(DISTINCT review_id) FROM reviews) AS n_review,
  (SELECT count(*) FILTER (WHERE contains(date, '2018')) FROM reviews) AS n_review_2018,
  (SELECT count(DISTINCT user_id) FROM reviews) AS n_user,
  (SELECT coalesce(list({'id': id, 'n': n} ORDER BY n DESC, id), []) FROM u) AS top10_user,
  (SELECT count(DISTINCT business_id) FROM reviews) AS n_business,
  (SELECT coalesce(list({'id': id, 'n': n} ORDER BY n DESC, id), []) FROM b) AS top10_business
"""

BUSINESS_RATING_SUMMARY_SQL = """
SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
       avg(stars) AS stars_mean, min(stars) AS stars_min, max(stars) AS stars_max
FROM reviews GROUP BY business_id
"""

USER_RATING_SUMMARY_SQL = """
SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       avg(stars) AS stars_mean
FROM reviews GROUP BY user_id
"""

STAR_HISTOGRAM_PER_BUSINESS_SQL = """
SELECT business_id, stars, count(*) AS n FROM reviews GROUP BY business_id, stars
"""

# Year of a review date in its three known spellings, null for any other.
REVIEW_YEAR_SQL = """
year(coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'),
              try_strptime(date, '%Y-%m-%d'),
              try_strptime(date, '%d/%m/%Y')))::INTEGER
"""

YEARLY_REVIEW_COUNTS_SQL = f"""
SELECT {REVIEW_YEAR_SQL} AS year, count(*) AS n_rows, count(DISTINCT review_id) AS n_reviews
FROM reviews GROUP BY 1 ORDER BY 1 NULLS LAST
"""

TOP_USERS_PER_YEAR_SQL = f"""
WITH c AS (
  SELECT {REVIEW_YEAR_SQL} AS year, user_id, count(*) AS n
  FROM reviews GROUP BY 1, 2),
r AS (
  SELECT year, row_number() OVER (PARTITION BY year ORDER BY n DESC, user_id)::INTEGER AS rank,
         user_id, n
  FROM c WHERE year IS NOT NULL)
SELECT year, rank, user_id, n FROM r WHERE rank <= 10
"""
