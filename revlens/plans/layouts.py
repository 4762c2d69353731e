"""How review rows spread over partitions, as read and after placement by
business id, and proof that the busiest businesses do not depend on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.layout import (
    hash_partition,
    hash_partition_profile,
    partition_profile,
    prefix_partition_profile,
    profile_as_array,
    repartition_by_key,
    repartition_by_prefix,
)
from revlens.plans.common import reviews_table
from revlens.plans.summary import top_businesses

DEFAULT_PARTITIONS = 40


def _layout_row(profile: DataFrame, name: str) -> DataFrame:
    return profile.agg(
        F.lit(name).alias("layout"),
        F.count(F.lit(1)).cast("int").alias("n_partition"),
        profile_as_array(profile).alias("n_items"),
    )


def compare_layouts(
    reviews: DataFrame, n: int = DEFAULT_PARTITIONS, key: str = "business_id", by: str = "prefix"
) -> DataFrame:
    """Two rows, ``default`` (as read) and ``customized`` (placed into ``n``
    partitions by the first character of ``key``, or with ``by="key"`` by a
    hash of the whole key), each with its partition count and rows per
    partition in partition order, zeros included."""
    rows = reviews.select(key)
    default = _layout_row(partition_profile(rows), "default")
    # The placement rule gives every row's partition, so the customized
    # profile is counted where the rows are, without shuffling them.
    if by == "prefix":
        placed = prefix_partition_profile(rows, n, key)
    elif by == "key":
        placed = hash_partition_profile(rows, n, key)
    else:
        raise ValueError(f"unknown layout {by!r}: use 'prefix' or 'key'")
    customized = _layout_row(placed, "customized")
    return default.unionByName(customized)


def top_businesses_by_layout(
    reviews: DataFrame, n: int = DEFAULT_PARTITIONS, key: str = "business_id", by: str = "prefix"
):
    """Top businesses on the input layout and on the customized layout."""
    placed = repartition_by_prefix(reviews, n, key) if by == "prefix" else repartition_by_key(reviews, n, key)
    return top_businesses(reviews), top_businesses(placed)


def prefix_layout_profile(reviews: DataFrame, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Rows per partition, all ``n`` of them, when placed by the first character of business id."""
    return prefix_partition_profile(reviews, n, "business_id")


def business_placement(reviews: DataFrame, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Where each business lands when rows are hash-placed on the whole business id.

    The partition comes from the hash-partitioning rule itself, so only the
    per-business counts are shuffled, never the rows.
    """
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("business_id", hash_partition("business_id", n).alias("partition_id"), "n_rows")


def placed_business_layout(reviews: DataFrame, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """The same report read off an actual ``repartition(n, business_id)``."""
    placed = repartition_by_key(reviews.select("business_id"), n, "business_id")
    tagged = placed.select("business_id", F.spark_partition_id().alias("partition_id"))
    return tagged.groupBy("business_id", "partition_id").agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------- table level


def compare_layouts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return compare_layouts(reviews_table(spark, root))


def partition_profile_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return prefix_layout_profile(reviews_table(spark, root))


def repartition_by_key_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return business_placement(reviews_table(spark, root))


# ---------------------------------------------------------------- reference SQL

PARTITION_PROFILE_SQL = """
WITH p AS (
  SELECT (CASE WHEN business_id = '' THEN 0 ELSE unicode(business_id) END) % 40 AS partition_id,
         count(*) AS n
  FROM reviews GROUP BY 1)
SELECT r.range::INTEGER AS partition_id, coalesce(p.n, 0)::BIGINT AS n_items
FROM range(40) r LEFT JOIN p ON p.partition_id = r.range ORDER BY 1
"""
