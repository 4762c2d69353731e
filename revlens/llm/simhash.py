"""Near-duplicate documents by SimHash, found through an index of byte positions.

Two 64-bit fingerprints that differ in at most d bits differ in at most d of
their 8 bytes, so they share at least 8 - d positional bytes.  The inverted
index is keyed by that guaranteed minimum: every fingerprint is posted under
each choice of 8 - d byte positions.  A posting therefore only brings together
fingerprints that reach the minimum, and it stays small even for a large group
of near copies, since its members differ in d bytes at most.  The bit distance
is then verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import read, stored, text_bytes
from revlens.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Shingles whose bits are counted at once, which bounds memory for very long texts.
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    Words are lower-cased (A-Z) and separated by ASCII white space.  A text of
    fewer words is one shingle; a text without words, or null, gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, computed beside the other columns of its row."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text_bytes(text_col))


def link_fingerprints(distinct: DataFrame, col: str = "fingerprint", max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(src, dst)`` of distinct fingerprints at ``max_bits`` or fewer bits apart, each once or more.

    A fingerprint has a bounded number of neighbours at that distance, so the
    pairs grow in proportion to the fingerprints.
    """
    shared = 8 - max_bits
    masks = [sum(0xFF << (8 * p) for p in kept) for kept in combinations(range(8), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = distinct.select(
        F.col(col).alias("fp"), F.posexplode(F.array(*[F.col(col).bitwiseAND(F.lit(m)) for m in signed])).alias("positions", "bytes")
    )
    a, b = postings.alias("a"), postings.alias("b")
    near = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits
    met = (F.col("a.positions") == F.col("b.positions")) & (F.col("a.bytes") == F.col("b.bytes"))
    # postings are many times what Spark expects from the stored fingerprints, so they must not be broadcast
    return a.join(b.hint("merge"), met & (F.col("a.fp") < F.col("b.fp")) & near).select(F.col("a.fp").alias("src"), F.col("b.fp").alias("dst"))


def group_fingerprints(rows: DataFrame, id_col: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint, component_id``: the smallest id among all rows reachable from a fingerprint.

    Copies are one fingerprint here, however many they are.  Ids that are null
    count only where a group has no other.
    """
    own = stored(rows.groupBy("fingerprint").agg(F.min(id_col).alias("low")))
    roots = connected_components(link_fingerprints(own, max_bits=max_bits))
    joined = own.join(roots.hint("merge"), own.fingerprint == roots.node, "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("root")
    )
    lows = joined.groupBy("root").agg(F.min("low").alias("component_id"))
    return joined.join(lows.hint("merge"), "root").select("fingerprint", "component_id", "root")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, its fingerprint in hexadecimal, and the smallest id of its group."""
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprints(text_col).alias("fingerprint")))
    return rows.join(group_fingerprints(rows, max_bits=max_bits).hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: the smallest id of each group stays, once.

    All columns of ``docs`` are kept.  A group whose ids are all null keeps one row.
    """
    columns = docs.columns
    # texts are fingerprinted once, and found again by a digest
    digest = F.coalesce(F.md5(text_bytes(text_col)), F.lit(""))
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), digest.alias("digest"), fingerprints(text_col).alias("fingerprint")))
    groups = group_fingerprints(rows, max_bits=max_bits)
    # of the rows with the group's smallest id one text stays, should the id repeat with others
    stay = (
        rows.distinct().join(groups, "fingerprint")
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root", "doc_id").agg(F.min("digest").alias("_kept_digest"))
        .select(F.coalesce("doc_id", F.lit(0)).alias("_kept_id"), F.isnull("doc_id").alias("_kept_null"), "_kept_digest")
    )
    tagged = docs.withColumns({"_kept_id": F.coalesce(F.col(id_col), F.lit(0)), "_kept_null": F.isnull(id_col), "_kept_digest": digest})
    keys = ["_kept_id", "_kept_null", "_kept_digest"]
    return tagged.join(stay, keys, "left_semi").dropDuplicates(keys).select(*columns)


def near_duplicate_groups_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_groups(read(spark, tables_dir, "documents"))
