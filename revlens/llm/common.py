"""Shared pieces of the corpus operators: tables, stored intermediates, id splits."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import checkpoint_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A folder nobody used yet, on the storage that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Cuts the lineage like ``checkpoint()``; the copy is compressed, read by
    column, and survives the loss of executors.
    """
    spark = df.sparkSession
    path = new_folder(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(col: str) -> Column:
    """The UTF-8 bytes of a text column, for Python code that works on bytes."""
    return F.col(col).cast("binary")


def id_remainder(id_col: str, n: int) -> Column:
    """crc32 of the id as text, modulo ``n``: a split that never depends on the rows around."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % n
