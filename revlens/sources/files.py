"""Readers for the review data.

``read_table`` opens one Parquet table of a table folder; the ``scan_*``
functions read the raw interchange formats (JSON Lines and a positional CSV)
with declared schemas.  All readers are lazy: column pruning and filters of
the caller reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import is_one_json_object
from revlens.sources.schemas import (
    BUSINESS_SCHEMA,
    FEED_SCHEMA,
    RATINGS_SCHEMA,
    REVIEW_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the table folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` (reviews, businesses, ratings, review_feed)."""
    return spark.read.parquet(table_path(root, name))


def _scan_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    # A line that isn't one JSON object, or holds a value of the wrong type,
    # fails the job.  Blank lines are skipped; absent fields read as null.
    blank = F.col("value").rlike(r"^\s*$")
    lines = spark.read.text(path).filter(~blank)
    # a filter of the caller may run before the one above, so blank lines must not fail here
    checked = F.when(is_one_json_object("value"), F.col("value")).when(~blank,
        F.raise_error(F.concat(F.lit("not exactly one JSON object: "), F.substring("value", 1, 200)))
    )
    return lines.select(F.from_json(checked, schema, {"mode": "FAILFAST"}).alias("row")).select("row.*")


def scan_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews from JSON Lines with the declared review schema."""
    return _scan_json_lines(spark, path, REVIEW_SCHEMA)


def scan_businesses(spark: SparkSession, path: str) -> DataFrame:
    """Read the business directory from JSON Lines; unknown fields are ignored."""
    return _scan_json_lines(spark, path, BUSINESS_SCHEMA)


def scan_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the user,business,rating file by position.

    Lines are split on every comma with no quote handling, as the file is
    written; no header handling is done here (repeated header rows are
    removed by :func:`revlens.operators.relational.drop_header_rows`), extra
    fields are tolerated and dropped, and white space and empty text are kept
    as they are.
    """
    # the CSV reader would turn empty text into null
    fields = F.split("value", ",", -1)
    return spark.read.text(path).filter(F.col("value") != "").select(
        *[F.get(fields, F.lit(i)).alias(name) for i, name in enumerate(RATINGS_SCHEMA.fieldNames())]
    )


def scan_review_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed lines stored as a table of (line_id, batch_id, loaded_at, line)."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)
