"""Helpers shared by the jobs: opening the tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.sources.files import read_table


def reviews_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews")


def businesses_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "businesses")


def ratings_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratings")


def feed_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_feed")
