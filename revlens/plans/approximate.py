"""Approximate counts, heavy hitters and medians with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.relational import measure_desc_key_asc
from revlens.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    heavy_hitters,
    merged_distinct_estimate,
    merged_quantile,
    quantile_sketch,
)
from revlens.plans.common import businesses_table, reviews_table

# Keys at or above 1 % of rows must be reported and keys below 0.5 % must not;
# reporting from an estimated share of 0.75 % leaves room for the estimate's
# error on both sides.
HEAVY_REPORT_SHARE = 0.0075


def approx_count_users(reviews: DataFrame) -> DataFrame:
    return reviews.agg(F.coalesce(distinct_estimate("user_id"), F.lit(0)).cast("bigint").alias("n_user"))


def approx_users_per_city(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Distinct reviewers per city, from per-business sketches merged per city."""
    per_business = reviews.groupBy("business_id").agg(distinct_sketch("user_id").alias("s"))
    joined = per_business.join(businesses.select("business_id", "city"), "business_id")
    return joined.groupBy("city").agg(merged_distinct_estimate("s").cast("bigint").alias("n_users"))


def approx_top_businesses(reviews: DataFrame) -> DataFrame:
    return heavy_hitters(reviews.select("business_id"), "business_id", HEAVY_REPORT_SHARE).orderBy(
        *measure_desc_key_asc("n", "business_id")
    )


def approx_city_median_stars(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Median stars per city from per-business quantile sketches; exact review counts."""
    per_business = reviews.groupBy("business_id").agg(
        quantile_sketch("stars").alias("s"), F.count(F.lit(1)).alias("n")
    )
    joined = per_business.join(businesses.select("business_id", "city"), "business_id")
    return joined.groupBy("city").agg(
        merged_quantile("s", 0.5).alias("median_stars"), F.sum("n").alias("n_reviews")
    )


def approx_count_users_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_count_users(reviews_table(spark, root))


def approx_users_per_city_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_users_per_city(reviews_table(spark, root), businesses_table(spark, root))


def approx_top_businesses_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_businesses(reviews_table(spark, root))


def approx_city_median_stars_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_city_median_stars(reviews_table(spark, root), businesses_table(spark, root))
