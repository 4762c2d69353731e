"""Streaming upsert of the review feed, and reports over the feed stream.

The review table is kept as an immutable base plus a *delta*: the winning
feed version of every review id fed so far.  A line may come again much later,
which must change nothing, so every micro-batch writes the first arrival of each
of its lines, as an attempt at its epoch (a replayed epoch writes a new attempt
that supersedes the old one; nothing is deleted); readers drop repeated lines and
take the latest version per review id across epochs.  The
write per micro-batch grows with the batch, not with the feed so far or
the review table.  Bad lines go to the quarantine folder of the epoch.
Reading the table is ``apply_versions(base, delta)``; folding the delta
into the base is a batch job (``plans.feed.ingest_review_feed``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import review_instant_utc
from revlens.operators.feed import (
    apply_versions,
    classify_feed,
    first_arrivals,
    latest_versions,
    quarantine_rows,
    valid_versions,
)
from revlens.operators.relational import measure_desc_key_asc, per_business_stars
from revlens.plans.cities import city_ratings
from revlens.plans.common import businesses_table, reviews_table
from revlens.plans.feed import FEED_CLASSIFIED_SQL
from revlens.sources.files import table_path
from revlens.sources.schemas import QUARANTINE_SCHEMA
from revlens.sources.sinks import write_table
from revlens.sources.storage import latest_complete
from revlens.streaming.changelog import (
    committed_epochs,
    epoch_path,
    epoch_writer,
    read_epochs,
    read_latest_per_key,
    run_folder,
    run_to_end,
    write_epoch,
)
from revlens.streaming.sources import stream_feed

LATE_AFTER_DAYS = 7


class FeedUpsert:
    """``foreachBatch`` handler maintaining the delta and quarantine folders."""

    def __init__(self, state_dir: str, businesses: DataFrame | None = None, base: DataFrame | None = None):
        self.delta_dir = f"{state_dir}/delta"
        self.quarantine_dir = f"{state_dir}/quarantine"
        self.ranking_dir = f"{state_dir}/city_ratings"
        self.base_sums_dir = f"{state_dir}/base_business_sums"
        self.businesses = businesses
        self.base = base

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        classified = classify_feed(batch).persist()
        try:
            write_epoch(quarantine_rows(classified), self.quarantine_dir, epoch_id)
            write_epoch(first_arrivals(valid_versions(classified)), self.delta_dir, epoch_id)
        finally:
            classified.unpersist()
        if self.businesses is not None and self.base is not None:
            ranking = city_ratings_with_delta(
                self._base_sums(spark), self.base, self.current_delta(spark), self.businesses
            )
            write_epoch(ranking, self.ranking_dir, epoch_id)

    def _base_sums(self, spark: SparkSession) -> DataFrame:
        """Per-business star sums of the base table, computed once per state folder."""
        path = latest_complete(spark, self.base_sums_dir)
        if path is None:
            path = write_table(per_business_stars(self.base), self.base_sums_dir)
        return spark.read.parquet(path)

    def current_delta(self, spark: SparkSession) -> DataFrame | None:
        """Latest version per review id over every committed epoch."""
        if not committed_epochs(spark, self.delta_dir):
            return None
        return latest_versions(read_epochs(spark, self.delta_dir).drop("epoch"))

    def table(self, spark: SparkSession, base: DataFrame) -> DataFrame:
        delta = self.current_delta(spark)
        return base if delta is None else apply_versions(base, delta)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        if not committed_epochs(spark, self.quarantine_dir):
            return spark.createDataFrame([], QUARANTINE_SCHEMA)
        return read_epochs(spark, self.quarantine_dir).drop("epoch")

    def ranking(self, spark: SparkSession) -> DataFrame:
        """The city ranking after the latest epoch (the base's ranking before any)."""
        epochs = committed_epochs(spark, self.ranking_dir)
        if epochs:
            ranking = spark.read.parquet(epoch_path(spark, self.ranking_dir, epochs[-1]))
        else:
            ranking = city_ratings(self.base, self.businesses)
        return ranking.orderBy(*measure_desc_key_asc("stars", "city"))


def city_ratings_with_delta(
    base_sums: DataFrame, base: DataFrame, delta: DataFrame, businesses: DataFrame
) -> DataFrame:
    """City ranking of ``apply_versions(base, delta)`` from stored per-business sums.

    Base rows replaced by the delta are subtracted and the delta rows
    added, so the per-batch work is a semi-join of the base with the fed
    ids plus aggregations over the (small) delta, never a full re-aggregation.
    """
    replaced = base.join(delta.select("review_id"), "review_id", "left_semi")
    minus = per_business_stars(replaced).select(
        "business_id", (-F.col("stars_sum")).alias("stars_sum"), (-F.col("n")).alias("n")
    )
    plus = per_business_stars(delta)
    sums = (
        base_sums.unionByName(minus)
        .unionByName(plus)
        .groupBy("business_id")
        .agg(F.sum("stars_sum").alias("stars_sum"), F.sum("n").alias("n"))
        .filter(F.col("n") > 0)
    )
    joined = sums.join(businesses.select("business_id", "city"), "business_id")
    return joined.groupBy("city").agg(
        (F.sum("stars_sum") / F.sum("n")).alias("stars")
    )


def run_feed_upsert(feed_stream: DataFrame, state_dir: str, checkpoint: str, businesses=None, base=None) -> FeedUpsert:
    handler = FeedUpsert(state_dir, businesses, base)
    run_to_end(feed_stream.writeStream.foreachBatch(handler), checkpoint)
    return handler


# ------------------------------------------------------------ stateless / aggregated reports


def late_reviews(feed_stream: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Valid feed lines loaded more than ``days`` whole days after their date."""
    valid = classify_feed(feed_stream).filter(F.col("kind") == "valid")
    written = review_instant_utc("date")
    lag = F.floor((F.unix_micros("loaded_at") - F.unix_micros(written)) / F.lit(86_400_000_000)).cast("bigint")
    return (
        valid.select("line_id", "review_id", "loaded_at", lag.alias("lag_days"))
        .filter(F.col("lag_days") > days)
    )


def batch_count_updates(feed_stream: DataFrame) -> DataFrame:
    """Per (batch, kind, review id of valid lines) line counts."""
    c = classify_feed(feed_stream)
    return c.groupBy(
        "batch_id", "kind", F.when(F.col("kind") == "valid", F.col("review_id")).alias("review_id")
    ).agg(F.count(F.lit(1)).alias("n"))


def batch_counts_result(spark: SparkSession, out: str) -> DataFrame:
    counts = read_latest_per_key(spark, out, ["batch_id", "kind", "review_id"])
    return counts.groupBy("batch_id").agg(
        F.sum("n").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("kind") == "blank", F.col("n"))), F.lit(0)).alias("n_blank"),
        F.coalesce(F.sum(F.when(F.col("kind") == "valid", F.col("n"))), F.lit(0)).alias("n_valid"),
        F.coalesce(F.sum(F.when(F.col("kind") == "invalid", F.col("n"))), F.lit(0)).alias("n_invalid"),
        F.count_if((F.col("kind") == "valid") & F.col("review_id").isNotNull()).alias("n_reviews"),
    )


# ------------------------------------------------------------ table level


def _feed_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return stream_feed(spark, table_path(root, "review_feed"), max_files)


def stream_review_feed_from_tables(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "review_feed")
    handler = run_feed_upsert(_feed_stream(spark, root), f"{folder}/state", f"{folder}/checkpoint")
    return handler.table(spark, reviews_table(spark, root))


def stream_city_ratings_from_feed_from_tables(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "city_ratings_from_feed")
    handler = run_feed_upsert(
        _feed_stream(spark, root),
        f"{folder}/state",
        f"{folder}/checkpoint",
        businesses=businesses_table(spark, root),
        base=reviews_table(spark, root),
    )
    return handler.ranking(spark)


def stream_late_feed_reviews_from_tables(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "late_feed_reviews")
    out = f"{folder}/out"
    writer = late_reviews(_feed_stream(spark, root)).writeStream.format("parquet").option("path", out)
    run_to_end(writer, f"{folder}/checkpoint")
    return spark.read.parquet(out)


def stream_feed_batch_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "feed_batch_counts")
    out = f"{folder}/out"
    writer = batch_count_updates(_feed_stream(spark, root)).writeStream.outputMode("update").foreachBatch(
        epoch_writer(out)
    )
    run_to_end(writer, f"{folder}/checkpoint")
    return batch_counts_result(spark, out)


# ------------------------------------------------------------ reference SQL

STREAM_LATE_FEED_REVIEWS_SQL = f"""
WITH {FEED_CLASSIFIED_SQL},
v AS (
  SELECT line_id, line ->> '$.review_id' AS review_id, loaded_at,
         coalesce(try_strptime(line ->> '$.date', '%Y-%m-%d %H:%M:%S'),
                  try_strptime(line ->> '$.date', '%Y-%m-%d'),
                  try_strptime(line ->> '$.date', '%d/%m/%Y')) AS written
  FROM classified WHERE NOT blank AND reason IS NULL),
l AS (
  SELECT line_id, review_id, loaded_at,
         floor((epoch_us(loaded_at) - epoch_us(timezone('UTC', written))) / 86400000000)::BIGINT
           AS lag_days
  FROM v WHERE written IS NOT NULL)
SELECT * FROM l WHERE lag_days > 7
"""

STREAM_FEED_BATCH_COUNTS_SQL = f"""
WITH {FEED_CLASSIFIED_SQL}
SELECT batch_id, count(*) AS n_lines,
       count(*) FILTER (WHERE blank) AS n_blank,
       count(*) FILTER (WHERE NOT blank AND reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid,
       count(DISTINCT CASE WHEN NOT blank AND reason IS NULL THEN line ->> '$.review_id' END)
         AS n_reviews
FROM classified GROUP BY batch_id
"""
