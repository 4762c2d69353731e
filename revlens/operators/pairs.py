"""Pairs of ids that share a key, with hot keys split over many tasks.

A self-join on a key emits every pair inside each key group, so a group of
m rows costs m(m-1)/2 pairs in the task that owns the key — and adaptive
execution cannot see it, because that task's input is small; only its
output is large.  Groups above ``target_rows`` are therefore salted on a
grid: each row gets a salt ``s`` in [0, S) from a hash of its id, the left
copy of a row with salt ``a`` is sent to cells (a, b) for b >= a and the
right copy of a row with salt ``b`` to cells (a, b) for a <= b.  Every
unordered pair of rows meets in exactly one cell, each cell holds about
2m/S rows, and the S(S+1)/2 cells spread over the cluster.  Groups below
the threshold use a single cell, so ordinary keys are not replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group is split once it holds more rows than this; each cell then holds
# about twice this many rows and a few million pairs.
TARGET_GROUP_ROWS = 2000


def pairs_sharing_key(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    carry: Sequence[str] = (),
    target_rows: int = TARGET_GROUP_ROWS,
) -> DataFrame:
    """Rows ``(id_1, id_2, *carry_1, *carry_2)`` for every pair of distinct ids
    sharing a key, smaller id first (one row per pair and shared key)."""
    keys = list(keys)
    fields = [id_col, *carry]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    salts = (
        sizes.filter(F.col("_rows") > target_rows)
        .select(*keys, F.ceil(F.col("_rows") / target_rows).cast("int").alias("_salts"))
    )
    tagged = (
        df.join(salts, keys, "left")
        .withColumn("_salts", F.coalesce("_salts", F.lit(1)))
        .withColumn("_salt", F.pmod(F.xxhash64(id_col), F.col("_salts")).cast("int"))
        .withColumn("_row", F.struct(*[F.col(c) for c in fields]))
    )
    left = tagged.select(
        *keys,
        F.col("_salt").alias("_a"),
        F.explode(F.sequence(F.col("_salt"), F.col("_salts") - 1)).alias("_b"),
        F.col("_row").alias("_x"),
    )
    right = tagged.select(
        *keys,
        F.explode(F.sequence(F.lit(0), F.col("_salt"))).alias("_a"),
        F.col("_salt").alias("_b"),
        F.col("_row").alias("_y"),
    )
    x, y = F.col("_x"), F.col("_y")
    joined = left.join(right, [*keys, "_a", "_b"]).filter(
        # within one cell take each pair once; across cells each pair meets once
        F.when(F.col("_a") == F.col("_b"), x[id_col] < y[id_col]).otherwise(x[id_col] != y[id_col])
    )
    first_smaller = x[id_col] < y[id_col]
    lo = F.when(first_smaller, x).otherwise(y)
    hi = F.when(first_smaller, y).otherwise(x)
    return joined.select(
        *[lo[c].alias(f"{c}_1") for c in fields],
        *[hi[c].alias(f"{c}_2") for c in fields],
    )
