"""Streaming readers for the review tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from revlens.sources.schemas import FEED_SCHEMA, REVIEW_SCHEMA
from revlens.sources.storage import is_directory


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table: a folder of files, or one file.

    New files added to the folder are picked up as they appear; a single
    file is read from its parent folder through a name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def stream_reviews(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, path, REVIEW_SCHEMA, max_files_per_trigger)


def stream_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, path, FEED_SCHEMA, max_files_per_trigger)
