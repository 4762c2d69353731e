"""Row placement and partition profiling.

``repartition_by_key`` hashes the whole key (Spark's Murmur3 hash
partitioning), so a later aggregation or join on the same key reuses the
layout without another exchange.  ``repartition_by_prefix`` places rows by
the code point of the key's first character, an explicit, engine-neutral
layout.  ``partition_profile`` counts rows per partition without moving
them: each task counts its own rows and only the counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def prefix_partition(key: str | Column, n: int) -> Column:
    """Target partition of a row: code point of the key's first character mod n.

    An empty key has code point 0 and goes to partition 0.
    """
    c = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.ascii(c), F.lit(n)).cast("int")


def hash_partition(key: str | Column, n: int) -> Column:
    """Partition that ``repartition(n, key)`` sends a row to.

    Spark's hash partitioning is ``pmod(murmur3_hash(key), n)`` with the
    same seed as ``hash()``, so the placement can be computed per row
    without moving it.
    """
    c = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.hash(c), F.lit(n)).cast("int")


def repartition_by_key(df: DataFrame, n: int, key: str) -> DataFrame:
    """Hash-partition rows into ``n`` partitions on the whole key."""
    return df.repartition(n, key)


def repartition_by_prefix(df: DataFrame, n: int, key: str) -> DataFrame:
    """Place rows into ``n`` partitions by the first character of the key."""
    return df.repartitionById(n, prefix_partition(key, n))


def _fill_partitions(spark: SparkSession, counts: DataFrame, n: int) -> DataFrame:
    """Complete (partition_id, n_items) with zeros for empty partitions, ordered."""
    ids = spark.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return (
        ids.join(counts, "partition_id", "left")
        .select("partition_id", F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"))
        .orderBy("partition_id")
    )


def partition_profile(df: DataFrame, n: int | None = None) -> DataFrame:
    """Rows in every partition of ``df`` as laid out, empty partitions as 0.

    ``n`` defaults to the frame's partition count (the only RDD call in the
    library, needed because the count of a physical layout is not a column).
    """
    if n is None:
        n = df.rdd.getNumPartitions()
    counts = (
        df.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )
    return _fill_partitions(df.sparkSession, counts, n)


def prefix_partition_profile(df: DataFrame, n: int, key: str) -> DataFrame:
    """Rows per partition that :func:`repartition_by_prefix` would produce.

    Computed from the placement rule with a partial aggregation, so the
    profile of the layout costs no shuffle of the rows themselves.
    """
    counts = (
        df.select(prefix_partition(key, n).alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )
    return _fill_partitions(df.sparkSession, counts, n)


def hash_partition_profile(df: DataFrame, n: int, key: str) -> DataFrame:
    """Rows per partition that :func:`repartition_by_key` would produce."""
    counts = (
        df.select(hash_partition(key, n).alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )
    return _fill_partitions(df.sparkSession, counts, n)


def profile_as_array(profile: DataFrame) -> Column:
    """Aggregate expression folding a profile into ``n_items`` in partition order."""
    return F.transform(
        F.sort_array(F.collect_list(F.struct("partition_id", "n_items"))),
        lambda s: s["n_items"],
    )
