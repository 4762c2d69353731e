"""Business ratings corrected for how strictly their reviewers rate.

Stars are explained as the mean of all reviews plus an offset of the business and one
of the reviewer.  Both are drawn towards zero, so few reviews move little.  The best
offsets are found by turns: those of the businesses with the reviewers' held fixed,
then the other way round, until they settle.  Every turn is a join and a sum over
one row per business and reviewer, and only the businesses' offsets are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.relational import measure_desc_key_asc
from revlens.plans.common import reviews_table
from revlens.plans.history import load_reviews
from revlens.session import reliable_checkpoint

# An offset counts as if so many more reviews had found none.
PULL = 10.0
# Offsets have settled once none moves by more stars than this.
SETTLED = 1e-5


def _offsets(pairs: DataFrame, key: str, name: str, other: DataFrame | None, other_key: str, other_name: str) -> DataFrame:
    """The best offset for each ``key``, with those of the other side held fixed (none yet: all zero)."""
    known = pairs.withColumn(other_name, F.lit(0.0)) if other is None else pairs.join(other, other_key)
    left = F.sum(F.col("apart") - F.col("n") * F.col(other_name))
    return known.groupBy(key).agg((left / (F.sum("n") + PULL)).alias(name))


def adjusted_business_ratings(reviews: DataFrame, settled: float = SETTLED) -> DataFrame:
    """Businesses by adjusted stars: ``business_id, n_reviews, stars, adjusted_stars``, over current reviews."""
    sums = reliable_checkpoint(
        load_reviews(reviews).groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    )
    mean = sums.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0
    pairs = sums.select("business_id", "user_id", "n", (F.col("total") - F.col("n") * mean).alias("apart"))
    users, businesses, moved = None, None, None
    while moved is None or moved > settled:
        before = businesses
        businesses = reliable_checkpoint(_offsets(pairs, "business_id", "b", users, "user_id", "u"))
        if before is None:
            moved = businesses.agg(F.max(F.abs("b"))).first()[0] or 0.0
        else:
            change = F.max(F.abs(F.col("b") - F.col("b_before")))
            moved = businesses.join(before.withColumnRenamed("b", "b_before"), "business_id").agg(change).first()[0] or 0.0
        users = _offsets(pairs, "user_id", "u", businesses, "business_id", "b")
    own = sums.groupBy("business_id").agg(F.sum("n").alias("n_reviews"), (F.sum("total") / F.sum("n")).alias("stars"))
    return (
        own.join(businesses, "business_id")
        .select("business_id", "n_reviews", "stars", (F.col("b") + mean).alias("adjusted_stars"))
        .orderBy(*measure_desc_key_asc("adjusted_stars", "business_id"))
    )


def adjusted_business_ratings_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return adjusted_business_ratings(reviews_table(spark, root))
