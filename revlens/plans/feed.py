"""Batch jobs over the raw review feed: quarantine, upsert, and the city
ranking of the updated review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.feed import classify_feed, ingest, quarantine_rows
from revlens.plans.cities import city_ratings
from revlens.plans.common import businesses_table, feed_table, reviews_table


def ingest_review_feed(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """Every review row without a valid feed line, plus one winning row per fed id."""
    return ingest(reviews, feed)


def quarantine_review_feed(feed: DataFrame) -> DataFrame:
    """Every non-blank line that cannot be loaded, with the first reason that applies."""
    return quarantine_rows(classify_feed(feed))


def city_ratings_after_feed(reviews: DataFrame, feed: DataFrame, businesses: DataFrame) -> DataFrame:
    return city_ratings(ingest(reviews, feed), businesses)


def feed_edit_history(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """Every valid feed line as a version of its review, with the stars change it made.

    Versions count by load time, then line.  A line that repeats an earlier one
    byte for byte is a replay and changes nothing.  Other lines are compared with
    the latest line before them that is no replay, and the first one with the
    review table, if its rows of that review agree on stars.
    """
    valid = classify_feed(feed).filter(F.col("kind") == "valid").select("review_id", "line_id", "loaded_at", "stars", "digest")
    before = reviews.groupBy("review_id").agg(F.min("stars").alias("low"), F.max("stars").alias("high"))
    loaded = Window.partitionBy("review_id").orderBy("loaded_at", "line_id")
    same = Window.partitionBy("review_id", "digest").orderBy("loaded_at", "line_id")
    earlier = F.last(F.when(~F.col("is_replay"), F.col("stars")), ignorenulls=True).over(loaded.rowsBetween(Window.unboundedPreceding, -1))
    known = F.coalesce(earlier, F.when(F.col("low") == F.col("high"), F.col("low")))
    return (
        valid.withColumn("is_replay", F.row_number().over(same) > 1)
        .join(before, "review_id", "left")
        .select(
            "review_id", F.row_number().over(loaded).cast("bigint").alias("version"), "line_id", "loaded_at", "stars", "is_replay",
            F.when(F.col("is_replay"), F.lit(0.0)).otherwise(F.col("stars") - known).alias("stars_change"),
        )
        .orderBy("review_id", "version")
    )


def feed_edit_history_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return feed_edit_history(reviews_table(spark, root), feed_table(spark, root))


def ingest_review_feed_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return ingest_review_feed(reviews_table(spark, root), feed_table(spark, root))


def quarantine_review_feed_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_review_feed(feed_table(spark, root))


def city_ratings_after_feed_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return city_ratings_after_feed(
        reviews_table(spark, root), feed_table(spark, root), businesses_table(spark, root)
    )


# ---------------------------------------------------------------- reference SQL

FEED_CLASSIFIED_SQL = r"""
checked AS (
  SELECT line_id, batch_id, loaded_at,
         regexp_matches(line, '^\s*$') AS blank,
         CASE WHEN json_valid(line) THEN line END AS line
  FROM review_feed),
typed AS (
  SELECT *,
         coalesce(json_type(line) = 'OBJECT', false) AS ok,
         json_type(line, '$.review_id') AS t_review_id,
         json_type(line, '$.user_id') AS t_user_id,
         json_type(line, '$.business_id') AS t_business_id,
         json_type(line, '$.date') AS t_date,
         json_type(line, '$.stars') AS t_stars
  FROM checked),
classified AS (
  SELECT *,
    CASE
      WHEN blank THEN NULL
      WHEN NOT ok THEN 'malformed'
      WHEN t_review_id IS NULL OR t_user_id IS NULL OR t_business_id IS NULL OR t_date IS NULL
           OR t_stars IS NULL
           OR 'NULL' IN (t_review_id, t_user_id, t_business_id, t_date, t_stars)
           OR (t_review_id = 'VARCHAR' AND line ->> '$.review_id' = '')
           OR (t_user_id = 'VARCHAR' AND line ->> '$.user_id' = '')
           OR (t_business_id = 'VARCHAR' AND line ->> '$.business_id' = '')
           OR (t_date = 'VARCHAR' AND line ->> '$.date' = '') THEN 'missing_field'
      WHEN t_stars NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR t_review_id <> 'VARCHAR' OR t_user_id <> 'VARCHAR'
           OR t_business_id <> 'VARCHAR' OR t_date <> 'VARCHAR' THEN 'bad_type'
      WHEN (line ->> '$.stars')::DOUBLE < 1 OR (line ->> '$.stars')::DOUBLE > 5 THEN 'out_of_range'
    END AS reason
  FROM typed)"""

QUARANTINE_REVIEW_FEED_SQL = f"""
WITH {FEED_CLASSIFIED_SQL}
SELECT line_id, batch_id, loaded_at, reason FROM classified WHERE reason IS NOT NULL
"""

_MERGED = f"""
{FEED_CLASSIFIED_SQL},
valid AS (
  SELECT line ->> '$.review_id' AS review_id, line ->> '$.user_id' AS user_id,
         line ->> '$.business_id' AS business_id, (line ->> '$.stars')::DOUBLE AS stars,
         TRY_CAST(line ->> '$.useful' AS BIGINT) AS useful,
         TRY_CAST(line ->> '$.funny' AS BIGINT) AS funny,
         TRY_CAST(line ->> '$.cool' AS BIGINT) AS cool,
         line ->> '$.text' AS text, line ->> '$.date' AS date,
         loaded_at, line_id, row_number() OVER (PARTITION BY line ORDER BY loaded_at, line_id) > 1 AS is_replay
  FROM classified WHERE NOT blank AND reason IS NULL),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC, line_id DESC) AS rn
    FROM valid WHERE NOT is_replay) WHERE rn = 1),
merged AS (
  SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM reviews
  WHERE review_id NOT IN (SELECT review_id FROM winners)
  UNION ALL
  SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM winners)"""

INGEST_REVIEW_FEED_SQL = f"WITH {_MERGED} SELECT * FROM merged"

CITY_RATINGS_AFTER_FEED_SQL = f"""
WITH {_MERGED}
SELECT b.city, avg(m.stars) AS stars
FROM merged m JOIN businesses b ON m.business_id = b.business_id
GROUP BY b.city ORDER BY stars DESC, b.city NULLS LAST
"""

FEED_EDIT_HISTORY_SQL = f"""
WITH {FEED_CLASSIFIED_SQL},
valid AS (
  SELECT line ->> '$.review_id' AS review_id, line_id, loaded_at, (line ->> '$.stars')::DOUBLE AS stars,
         row_number() OVER (PARTITION BY line ORDER BY loaded_at, line_id) > 1 AS is_replay
  FROM classified WHERE NOT blank AND reason IS NULL),
base AS (SELECT review_id, CASE WHEN min(stars) = max(stars) THEN min(stars) END AS stars FROM reviews GROUP BY review_id),
earlier AS (
  SELECT v.line_id, max_by(e.stars, struct_pack(a := e.loaded_at, b := e.line_id)) AS stars
  FROM valid v JOIN valid e ON v.review_id = e.review_id AND NOT e.is_replay
    AND (e.loaded_at < v.loaded_at OR (e.loaded_at = v.loaded_at AND e.line_id < v.line_id))
  GROUP BY v.line_id)
SELECT v.review_id, row_number() OVER (PARTITION BY v.review_id ORDER BY v.loaded_at, v.line_id) AS version,
       v.line_id, v.loaded_at, v.stars, v.is_replay,
       CASE WHEN v.is_replay THEN 0 ELSE v.stars - coalesce(e.stars, b.stars) END AS stars_change
FROM valid v LEFT JOIN earlier e ON v.line_id = e.line_id LEFT JOIN base b ON v.review_id = b.review_id
ORDER BY v.review_id, version
"""
