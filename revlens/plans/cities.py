"""City-level reports over reviews joined to the business directory.

Reviews are first reduced to one row per business (or per business and
year) with a partial aggregation, and only then joined to the directory.
The result is the same as joining every review row — a business listed m
times still contributes its reviews m times — but the join no longer sees
the hot businesses that hold a large share of all reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import city_key, review_year
from revlens.operators.relational import (
    join_businesses as _join_businesses,
)
from revlens.operators.relational import (
    measure_desc_key_asc,
    per_business_stars,
    top_k_per_group,
)
from revlens.plans.common import businesses_table, reviews_table

DEFAULT_K = 10


def _listings(businesses: DataFrame) -> DataFrame:
    return businesses.select("business_id", "city")


def _city_sums(reviews: DataFrame, businesses: DataFrame, extra_keys=()) -> DataFrame:
    """(city, *extra_keys, stars_sum, n, n_businesses) over the joined rows."""
    per_business = per_business_stars(reviews, extra_keys)
    joined = per_business.join(_listings(businesses), "business_id", "inner")
    return joined.groupBy("city", *extra_keys).agg(
        F.sum("stars_sum").alias("stars_sum"),
        F.sum("n").alias("n"),
        F.count_distinct("business_id").alias("n_businesses"),
    )


def join_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Every (review row, listing) pair with the same business id."""
    return _join_businesses(reviews, businesses)


def city_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Mean stars per city as stored, every city ranked by mean descending.

    Cities are not cleaned (see :func:`city_ratings_normalized`); the empty
    string is a city and null cities form one group.
    """
    sums = _city_sums(reviews, businesses)
    return sums.select("city", (F.col("stars_sum") / F.col("n")).alias("stars")).orderBy(
        *measure_desc_key_asc("stars", "city")
    )


def top_cities(reviews: DataFrame, businesses: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The head of :func:`city_ratings`."""
    return city_ratings(reviews, businesses).limit(k)


def city_review_counts(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Joined review rows and distinct reviewed businesses per city as stored."""
    sums = _city_sums(reviews, businesses)
    return sums.select(
        "city", F.col("n").alias("n_reviews"), F.col("n_businesses")
    ).orderBy(*measure_desc_key_asc("n_reviews", "city"))


def yearly_city_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Mean stars and joined rows per (city, parsed year)."""
    with_year = reviews.select("business_id", "stars", review_year("date").alias("year"))
    sums = _city_sums(with_year, businesses, ["year"])
    return sums.select(
        "city",
        "year",
        (F.col("stars_sum") / F.col("n")).alias("stars"),
        F.col("n").alias("n_reviews"),
    ).orderBy(F.col("city").asc_nulls_last(), F.col("year").asc_nulls_last())


def city_keys(businesses: DataFrame) -> DataFrame:
    """Distinct (business_id, city_key) pairs, empty and null keys dropped.

    The key is computed once per distinct city spelling and joined back, so
    the Python normalisation runs on a handful of values, not every listing.
    """
    spellings = businesses.select("city").filter(F.col("city").isNotNull()).distinct()
    keyed = spellings.withColumn("city_key", city_key("city"))
    return (
        businesses.select("business_id", "city")
        .join(keyed, "city", "inner")
        .filter(F.col("city_key").isNotNull() & (F.col("city_key") != ""))
        .select("business_id", "city_key")
        .distinct()
    )


def city_ratings_normalized(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Mean stars per cleaned city key (NFC, trimmed, lower-cased)."""
    per_business = per_business_stars(reviews)
    joined = per_business.join(city_keys(businesses), "business_id", "inner")
    return (
        joined.groupBy("city_key")
        .agg(F.sum("stars_sum").alias("stars_sum"), F.sum("n").alias("n_reviews"))
        .select("city_key", (F.col("stars_sum") / F.col("n_reviews")).alias("stars"), "n_reviews")
        .orderBy(*measure_desc_key_asc("stars", "city_key"))
    )


def top_businesses_per_city(reviews: DataFrame, businesses: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-reviewed businesses of every city (distinct listings)."""
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    listings = _listings(businesses).distinct()
    joined = counts.join(listings, "business_id", "inner")
    return top_k_per_group(joined, ["city"], "n", "business_id", k).select(
        "city", F.col("rank").cast("int").alias("rank"), "business_id", "n"
    )


# ---------------------------------------------------------------- table level


def join_businesses_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return join_businesses(reviews_table(spark, root), businesses_table(spark, root))


def city_ratings_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return city_ratings(reviews_table(spark, root), businesses_table(spark, root))


def top_cities_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return top_cities(reviews_table(spark, root), businesses_table(spark, root))


def city_review_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return city_review_counts(reviews_table(spark, root), businesses_table(spark, root))


def yearly_city_ratings_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return yearly_city_ratings(reviews_table(spark, root), businesses_table(spark, root))


def city_ratings_normalized_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return city_ratings_normalized(reviews_table(spark, root), businesses_table(spark, root))


def top_businesses_per_city_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return top_businesses_per_city(reviews_table(spark, root), businesses_table(spark, root))


# ---------------------------------------------------------------- reference SQL

JOIN_BUSINESSES_SQL = """
SELECT r.business_id, r.stars, b.city
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
"""

CITY_RATINGS_SQL = """
SELECT b.city, avg(r.stars) AS stars
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
GROUP BY b.city ORDER BY stars DESC, b.city NULLS LAST
"""

TOP_CITIES_SQL = """
SELECT b.city, avg(r.stars) AS stars
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
GROUP BY b.city ORDER BY stars DESC, b.city NULLS LAST LIMIT 10
"""

CITY_REVIEW_COUNTS_SQL = """
SELECT b.city, count(*) AS n_reviews, count(DISTINCT r.business_id) AS n_businesses
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
GROUP BY b.city ORDER BY n_reviews DESC, b.city NULLS LAST
"""

YEARLY_CITY_RATINGS_SQL = """
SELECT b.city,
       year(coalesce(try_strptime(r.date, '%Y-%m-%d %H:%M:%S'),
                     try_strptime(r.date, '%Y-%m-%d'),
                     try_strptime(r.date, '%d/%m/%Y')))::INTEGER AS year,
       avg(r.stars) AS stars, count(*) AS n_reviews
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

CITY_RATINGS_NORMALIZED_SQL = """
WITH k AS (
  SELECT DISTINCT business_id, lower(trim(nfc_normalize(city))) AS city_key
  FROM businesses WHERE city IS NOT NULL),
j AS (
  SELECT k.city_key, r.stars FROM reviews r JOIN k ON r.business_id = k.business_id
  WHERE k.city_key <> '')
SELECT city_key, avg(stars) AS stars, count(*) AS n_reviews
FROM j GROUP BY city_key ORDER BY stars DESC, city_key
"""

TOP_BUSINESSES_PER_CITY_SQL = """
WITH c AS (SELECT business_id, count(*) AS n FROM reviews GROUP BY business_id),
l AS (SELECT DISTINCT business_id, city FROM businesses),
r AS (
  SELECT l.city, row_number() OVER (PARTITION BY l.city ORDER BY c.n DESC, c.business_id)::INTEGER
         AS rank, c.business_id, c.n
  FROM c JOIN l ON c.business_id = l.business_id)
SELECT city, rank, business_id, n FROM r WHERE rank <= 3
"""
