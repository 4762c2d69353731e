"""Mergeable sketches for one-pass, small-memory estimates.

HLL sketches count distinct values, KLL sketches summarise distributions
and the frequent-items sketch behind ``approx_top_k`` finds heavy hitters.
All three merge: they are built per business, where Spark combines them
map-side, and then merged per city, so a business listed under several
cities (or several times) costs one sketch, not one pass per listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HLL with 2^14 buckets: relative standard error about 0.8 %.
HLL_LG_K = 14
# KLL with k = 8192: normalised rank error far below 0.1 %; exact for
# groups of up to a few thousand values.
KLL_K = 8192
# Items tracked by the frequent-items sketch; its count error is a small
# multiple of N / capacity.
TOP_K_CAPACITY = 10000


def distinct_estimate(col: str) -> Column:
    """Aggregate expression estimating the distinct values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def distinct_sketch(col: str) -> Column:
    return F.hll_sketch_agg(col, HLL_LG_K)


def merged_distinct_estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col, True))


def quantile_sketch(col: str) -> Column:
    return F.kll_sketch_agg_double(col, F.lit(KLL_K))


def merged_quantile(sketch_col: str, rank: float) -> Column:
    return F.kll_sketch_get_quantile_double(F.kll_merge_agg_double(sketch_col, F.lit(KLL_K)), F.lit(rank))


def heavy_hitters(df: DataFrame, key: str, report_share: float, capacity: int = TOP_K_CAPACITY) -> DataFrame:
    """Keys whose estimated share of rows is at least ``report_share``.

    One aggregation builds the frequent-items sketch and the row count
    together; at most ``1 / report_share`` keys can qualify, so asking the
    sketch for that many is enough.
    """
    k = int(1 / report_share) + 1
    summary = df.agg(
        F.expr(f"approx_top_k(`{key}`, {k}, {capacity})").alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    return (
        summary.select(F.explode("top").alias("t"), "total")
        .select(F.col("t.item").alias(key), F.col("t.count").cast("bigint").alias("n"), "total")
        .filter(F.col("n") >= F.lit(report_share) * F.col("total"))
        .drop("total")
    )
