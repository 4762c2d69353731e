"""Data-quality reports: orphans, repeated rows and ids, conflicting
listings, unreviewed businesses and skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.relational import count_by_key, measure_desc_key_asc
from revlens.plans.common import businesses_table, reviews_table
from revlens.sources.schemas import REVIEW_COLUMNS

SKEW_SHARE_PERCENT = 1


def row_fingerprint(cols) -> F.Column:
    """SHA-256 of a row's JSON form: equal rows give equal fingerprints.

    JSON keeps field names, so a null in one field never equals a value in
    another.  Grouping on (id, fingerprint) instead of whole rows moves a few
    dozen bytes per row through the shuffle instead of the review text.
    """
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviewed business ids absent from the directory, with their review rows."""
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    listed = businesses.select("business_id").distinct()
    return counts.join(listed, "business_id", "left_anti").orderBy(
        *measure_desc_key_asc("n_reviews", "business_id")
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids on two or more rows: rows and distinct versions per id."""
    versions = reviews.select(
        "review_id", row_fingerprint(REVIEW_COLUMNS).alias("fp")
    ).groupBy("review_id", "fp").agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("review_id")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .filter(F.col("n_rows") >= 2)
        .orderBy(*measure_desc_key_asc("n_rows", "review_id"))
    )


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """The review dump without exact repeated rows; differing versions all stay."""
    return reviews.select(*REVIEW_COLUMNS).distinct()


def businesses_without_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Listed business ids with no review, with their number of listings."""
    listings = businesses.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_listings"))
    reviewed = reviews.select("business_id").distinct()
    return listings.join(reviewed, "business_id", "left_anti")


def conflicting_listings(businesses: DataFrame) -> DataFrame:
    """Business ids listed more than once: listings, distinct rows, distinct cities."""
    return (
        businesses.groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.count_distinct(F.struct(*businesses.columns)).alias("n_versions"),
            (
                F.count_distinct("city") + F.max(F.col("city").isNull().cast("bigint"))
            ).alias("n_cities"),
        )
        .filter(F.col("n_listings") >= 2)
        .orderBy("business_id")
    )


def skewed_keys(reviews: DataFrame, percent: int = SKEW_SHARE_PERCENT) -> DataFrame:
    """Business ids holding at least ``percent`` % of all review rows.

    The row count is a scalar subquery (a metadata-only count on Parquet), so
    per-business counts are compared with it without joining.
    """
    total = reviews.select(F.count(F.lit(1))).scalar()
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.filter(F.col("n") * 100 >= total * percent)
        .select("business_id", "n", (F.col("n") / total).alias("share"))
        .orderBy(*measure_desc_key_asc("n", "business_id"))
    )


# ---------------------------------------------------------------- table level


def orphan_reviews_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return orphan_reviews(reviews_table(spark, root), businesses_table(spark, root))


def duplicate_reviews_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_reviews(reviews_table(spark, root))


def dedupe_reviews_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_reviews(reviews_table(spark, root))


def businesses_without_reviews_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return businesses_without_reviews(reviews_table(spark, root), businesses_table(spark, root))


def business_city_changes(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Cities of businesses whose listings disagree on it, with the review rows at stake.

    Cities are compared as stored, null being one.  ``n_reviews`` is what the
    business adds to a city's rating, ``n_city_reviews`` what all businesses do.
    """
    listed = businesses.groupBy("business_id", "city").agg(F.count(F.lit(1)).alias("n_listings"))
    rated = listed.join(count_by_key(reviews, "business_id", "n"), "business_id", "left").select(
        "business_id", "city", "n_listings", F.coalesce(F.col("n") * F.col("n_listings"), F.lit(0)).alias("n_reviews")
    )
    cities = rated.groupBy("city").agg(F.sum("n_reviews").alias("n_city_reviews")).withColumnRenamed("city", "_city")
    disputed = listed.groupBy("business_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2).select("business_id")
    return (
        rated.join(disputed, "business_id", "left_semi")
        .join(cities, F.col("city").eqNullSafe(F.col("_city")))
        .drop("_city")
        .orderBy("business_id", "city")
    )


def business_city_changes_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return business_city_changes(businesses_table(spark, root), reviews_table(spark, root))


def conflicting_listings_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_listings(businesses_table(spark, root))


def skewed_keys_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return skewed_keys(reviews_table(spark, root))


# ---------------------------------------------------------------- reference SQL

ORPHAN_REVIEWS_SQL = """
SELECT business_id, count(*) AS n_reviews FROM reviews
WHERE business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)
GROUP BY business_id ORDER BY n_reviews DESC, business_id
"""

DUPLICATE_REVIEWS_SQL = """
WITH v AS (
  SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date,
         count(*) AS n
  FROM reviews GROUP BY ALL)
SELECT review_id, sum(n)::BIGINT AS n_rows, count(*) AS n_versions FROM v
GROUP BY review_id HAVING sum(n) >= 2 ORDER BY n_rows DESC, review_id
"""

DEDUPE_REVIEWS_SQL = """
SELECT DISTINCT review_id, user_id, business_id, stars, useful, funny, cool, text, date
FROM reviews
"""

BUSINESSES_WITHOUT_REVIEWS_SQL = """
SELECT business_id, count(*) AS n_listings FROM businesses
WHERE business_id NOT IN (SELECT business_id FROM reviews)
GROUP BY business_id
"""

CONFLICTING_LISTINGS_SQL = """
WITH v AS (SELECT DISTINCT * FROM businesses)
SELECT b.business_id, b.n_listings, v.n_versions, b.n_cities
FROM (SELECT business_id, count(*) AS n_listings,
             count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) AS n_cities
      FROM businesses GROUP BY business_id HAVING count(*) >= 2) b
JOIN (SELECT business_id, count(*) AS n_versions FROM v GROUP BY business_id) v
  ON b.business_id = v.business_id
ORDER BY b.business_id
"""

SKEWED_KEYS_SQL = """
WITH c AS (SELECT business_id, count(*) AS n FROM reviews GROUP BY business_id),
t AS (SELECT count(*) AS total FROM reviews)
SELECT c.business_id, c.n, c.n / t.total AS share FROM c, t
WHERE c.n * 100 >= t.total ORDER BY c.n DESC, c.business_id
"""

BUSINESS_CITY_CHANGES_SQL = """
WITH listed AS (SELECT business_id, city, count(*) AS n_listings FROM businesses GROUP BY ALL),
n AS (SELECT business_id, count(*) AS n FROM reviews GROUP BY business_id),
rated AS (
  SELECT l.*, coalesce(n.n * l.n_listings, 0) AS n_reviews FROM listed l LEFT JOIN n ON l.business_id = n.business_id)
SELECT * FROM (SELECT *, sum(n_reviews) OVER (PARTITION BY city)::BIGINT AS n_city_reviews FROM rated)
WHERE business_id IN (SELECT business_id FROM listed GROUP BY business_id HAVING count(*) >= 2)
ORDER BY business_id, city NULLS FIRST
"""
