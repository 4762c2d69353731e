"""Removal of lines that many documents share, such as licence texts and menus.

Lines are compared by a key: the line without white space at its ends, A-Z in
lower case.  Only 128-bit hashes of the keys of long enough lines are shuffled;
a count per hash, summed before the shuffle, finds those in many documents, and
each document then gets the set of its own hashes to drop.  Lines leave the text
by position.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import read, stored

MIN_CHARS = 20
MIN_DOCS = 3
_BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_keys(text: Column, min_chars: int) -> Column:
    """For each line its key's hash, or null where the key is too short to count."""

    def key_hash(line: Column) -> Column:
        # lower() is much faster, but also changes letters beyond ASCII
        ascii_only = F.octet_length(line) == F.length(line)
        key = F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))
        return F.when(F.length(line) >= min_chars, F.md5(key))

    return F.transform(F.transform(_lines(text), lambda line: F.trim(line, F.lit(_BLANKS))), key_hash)


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: each text without its shared lines.

    A key of ``min_chars`` characters found in ``min_docs`` documents loses all
    its lines but for those in the largest id holding it.  Each row is a
    document.  A null or empty text is one empty line; a null id is smaller
    than any other, and a line held by such rows alone stays.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    keys = F.filter(_line_keys(F.col("text"), min_chars), lambda k: k.isNotNull())
    held = stored(rows.select("doc_id", F.explode(F.array_distinct(keys)).alias("key")))
    # stored, so that Spark can split the rows of a line that very many documents hold when it joins
    shared = stored(held.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper")).filter(F.col("n") >= min_docs))
    drops = (
        held.join(shared, "key")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id").agg(F.collect_set("key").alias("drop"))
        .withColumnRenamed("doc_id", "dropped_from")
    )
    marked = rows.join(drops, F.col("doc_id").eqNullSafe(F.col("dropped_from")), "left")
    by_line = F.arrays_zip(_lines(F.col("text")).alias("line"), _line_keys(F.col("text"), min_chars).alias("key"))
    stays = lambda x: x["key"].isNull() | ~F.array_contains(F.col("drop"), x["key"])
    kept = F.when(F.col("drop").isNull(), _lines(F.col("text"))).otherwise(
        F.transform(F.filter(by_line, stays), lambda x: x["line"])
    )
    return marked.select("doc_id", F.size(_lines(F.col("text"))).cast("long").alias("n_lines"), kept.alias("kept")).select(
        "doc_id", F.array_join("kept", "\n").alias("text"), "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped")
    )


def line_dedup_digest(docs: DataFrame) -> DataFrame:
    """Lines before, lines dropped and the sha256 of what stays, per document."""
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def line_dedup_digest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_dedup_digest(read(spark, tables_dir, "documents"))
