"""Relational building blocks: validation, filters, the business join,
per-key counts and means, orderings and top-k.

Every function maps DataFrames to a DataFrame and leaves the physical plan
to Catalyst: aggregations get a map-side partial phase, top-k becomes a
``TakeOrderedAndProject`` and per-group top-k a ``WindowGroupLimit`` that
trims each group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import contains_text
from revlens.session import reliable_checkpoint


def project_required(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep ``cols`` and fail, naming the field, if one is missing or null.

    A missing column fails at analysis time; a null value fails the task that
    meets it.  The check is a filter, so that column pruning cannot remove it,
    and part of each value, so that a later join's own null filter cannot drop
    the row before it is checked.
    """
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"required field(s) missing from input: {', '.join(missing)}")

    def fail(c: str) -> Column:
        return F.raise_error(F.lit(f"required field '{c}' is missing or null"))

    cond = F.lit(True)
    for c in cols:
        cond = cond & F.when(F.col(c).isNull(), fail(c)).otherwise(F.lit(True))
    checked = [F.coalesce(F.col(c), fail(c).cast(df.schema[c].dataType)).alias(c) for c in cols]
    return df.filter(cond).select(*checked)


def drop_header_rows(df: DataFrame, col: str = "user_id", header_value: str = "user_id") -> DataFrame:
    """Drop every row whose ``col`` equals the header text (repeated headers of joined files)."""
    return df.filter(~F.col(col).eqNullSafe(F.lit(header_value)))


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose string column contains ``text`` at any position."""
    return df.filter(contains_text(col, text))


def join_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Inner equi-join of review rows to listings: ``(business_id, stars, city)``.

    A business listed m times yields m rows per review; reviews of unlisted
    businesses and listings without reviews vanish.
    """
    r = reviews.select("business_id", "stars")
    b = businesses.select("business_id", "city")
    return r.join(b, "business_id", "inner").select("business_id", "stars", "city")


def per_business_stars(reviews: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate reviews to ``(business_id, *extra_keys, stars_sum, n)``.

    Joining this instead of raw reviews to the directory gives the same
    per-city sums and counts, but the join sees one row per business, so a
    business holding a large share of all reviews no longer skews it.
    """
    return reviews.groupBy("business_id", *extra_keys).agg(
        F.sum("stars").alias("stars_sum"), F.count(F.lit(1)).alias("n")
    )


def count_by_key(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per key, duplicates included."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def mean_by_key(df: DataFrame, key: str, value: str, name: str | None = None) -> DataFrame:
    """Unrounded mean of ``value`` per key, every row weighing the same."""
    return df.groupBy(key).agg(F.avg(value).alias(name or value))


def measure_desc_key_asc(measure: str, key: str) -> list[Column]:
    """Total order: measure descending, then key ascending by code point, nulls last."""
    return [F.col(measure).desc(), F.col(key).asc_nulls_last()]


def sort_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort by measure descending, then key ascending (ties broken by the key)."""
    return df.orderBy(*measure_desc_key_asc(measure, key))


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total ascending order on one or more string keys."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def top_k(df: DataFrame, measure: str, key: str, k: int = 10) -> DataFrame:
    """The first ``k`` rows by measure descending, key ascending."""
    return sort_by_measure(df, measure, key).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], measure: str, key: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group, ranked 1..k by measure desc, key asc.

    Spark plans the ``row_number() <= k`` filter as a partial group limit
    before the shuffle, so a large group never travels whole.
    """
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), F.col(key).asc_nulls_last())
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def fold_top_list(key: str, measure: str = "n") -> Column:
    """Aggregate expression folding a top-k frame into ``ARRAY<STRUCT<id, n>>``
    ordered by n descending, then id ascending."""
    pairs = F.sort_array(
        F.collect_list(F.struct((-F.col(measure)).alias("neg"), F.col(key).alias("id")))
    )
    return F.transform(pairs, lambda s: F.struct(s["id"].alias("id"), (-s["neg"]).alias("n")))


def global_rank(df: DataFrame, order: Sequence[Column], n_partitions: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Dense 1-based positions of all rows in a total order, without one task
    seeing every row.

    Rows are range-partitioned on the order, numbered within their
    partition, and shifted by the row counts of the partitions before them
    (a table with one row per partition).  The placed rows are written out
    once: range borders come from a sample, which a second reading could draw
    differently.
    """
    n = n_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = reliable_checkpoint(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    local = placed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    )
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, F.coalesce("_offset", F.lit(0)) + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )
