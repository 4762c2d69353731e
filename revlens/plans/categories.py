"""Ratings per business category.

The directory lists each business's categories as one comma-and-space
separated string.  Listings are reduced to distinct (business, category)
pairs, so a repeated listing does not count a business twice in a
category, while a business in several categories counts in each.  Reviews
are reduced to one row per business before the join, as in the city
reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.relational import measure_desc_key_asc, per_business_stars
from revlens.plans.common import businesses_table, reviews_table


def business_categories(businesses: DataFrame) -> DataFrame:
    """Distinct (business_id, category), categories trimmed, empty ones dropped."""
    exploded = businesses.select(
        "business_id", F.explode(F.split(F.col("categories"), ",")).alias("category")
    ).select("business_id", F.trim("category").alias("category"))
    return exploded.filter(F.col("category") != "").distinct()


def category_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per category: mean stars, review rows and reviewed businesses, by rows descending."""
    per_business = per_business_stars(reviews)
    joined = per_business.join(business_categories(businesses), "business_id")
    return (
        joined.groupBy("category")
        .agg(
            (F.sum("stars_sum") / F.sum("n")).alias("stars"),
            F.sum("n").alias("n_reviews"),
            F.count(F.lit(1)).alias("n_businesses"),
        )
        .orderBy(*measure_desc_key_asc("n_reviews", "category"))
    )


def category_ratings_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return category_ratings(reviews_table(spark, root), businesses_table(spark, root))


CATEGORY_RATINGS_SQL = """
WITH c AS (
  SELECT DISTINCT business_id, trim(cat) AS category
  FROM businesses, unnest(string_split(categories, ',')) AS t(cat)
  WHERE trim(cat) <> ''),
j AS (SELECT c.category, r.business_id, r.stars FROM reviews r JOIN c ON r.business_id = c.business_id)
SELECT category, avg(stars) AS stars, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses
FROM j GROUP BY category ORDER BY n_reviews DESC, category
"""
