"""Benchmark decontamination by winnowing.

Documents and test items are cut into windows of 13 words, an item of fewer words
being one window.  The fingerprint of a window is the smallest hash of 5 words in a
row inside it, so a window that both sides share has the same fingerprint on both.

Each distinct window of the items is stored once, with the set of items that hold it.
Tasks get a filter of the fingerprints, whose size is bounded however many items there
are, and hold documents against it in place.  Only the few windows that pass are
shuffled, as digests of their words, and joined with those of the items.  Texts are
never shuffled for it, and neither items nor documents pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import read, stored, text_bytes

WINDOW_WORDS = 13
HASH_WORDS = 5
# A document counts as contaminated once so large a share of its words is hit.
MIN_SHARE = 0.05
# Bits in the filter for each window of the items, and at most in all (64 MB).  A fuller
# filter lets more windows through to the join, which decides.
FILTER_BITS = 128
MAX_FILTER_BITS = 1 << 29

# Bytes that are part of a word stay, with A-Z in lower case; all others separate.
_WORD_BYTES = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes of text that are hashed, and looked at, together.
_SLICE_BYTES = 1 << 19
_CHUNK_BYTES = 1 << 21


def _slice_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    letters = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(letters != 32, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    # a polynomial in the letters: differences of running sums, moved to the same power
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(letters * np.multiply.accumulate(np.full(len(text), _BASE, np.uint64)), out=sums[1:])
    back = np.multiply.accumulate(np.full(len(text), _INVERSE, np.uint64))
    return starts, ends, (sums[ends] - sums[starts]) * back[starts]


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of a text that only blanks separate."""
    parts, at = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
    while at < len(text):
        end = text.find(b" ", at + _SLICE_BYTES)
        end = len(text) if end < 0 else end
        starts, ends, hashes = _slice_words(text[at:end])
        parts.append((starts + at, ends + at, hashes))
        at = end
    starts, ends, hashes = (np.concatenate(p) for p in zip(*parts))
    return starts, ends, hashes


def _fingerprints(words: np.ndarray, size: int, k: int) -> np.ndarray:
    """For every ``size`` words in a row the smallest hash of ``k`` of them in a row, spread over 64 bits."""
    k = min(k, size)
    n = len(words) - k + 1
    h = np.zeros(n, np.uint64)
    for i in range(k):
        h = h * np.uint64(_BASE) + words[i : n + i]
        h ^= h >> np.uint64(29)
    reach = 1
    while reach < size - k + 1:
        step = min(reach, size - k + 1 - reach)
        h = np.minimum(h[:-step], h[step:])
        reach += step
    h = (h + np.uint64(size)) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _digest(window: bytes) -> bytes:
    """128 bits that stand for the words of a window."""
    return blake2b(b" ".join(window.split()), digest_size=16).digest()


def item_windows(
    items: DataFrame, item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS, k: int = HASH_WORDS
) -> DataFrame:
    """Each distinct window of the items once: ``digest, size, fingerprint, items``.

    ``items`` names those that hold it in string order; an item without an id is
    named by empty text, and items without words have no window.
    """

    @F.pandas_udf("size int, digests array<binary>, fingerprints array<long>")
    def windows(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            low = (text or b"").translate(_WORD_BYTES)
            starts, ends, hashes = _words(low)
            size = min(window, len(starts))
            if size:
                digests = [_digest(low[a:b]) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist())]
                out.append((size, digests, _fingerprints(hashes, size, k).view(np.int64)))
            else:
                out.append((0, [], []))
        return pd.DataFrame(out, columns=["size", "digests", "fingerprints"])

    name = F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name")
    found = items.select(name, windows(text_bytes(item_text)).alias("w"))
    each = found.select("name", "w.size", F.inline(F.arrays_zip("w.digests", "w.fingerprints")).alias("digest", "fingerprint"))
    return stored(each.groupBy("digest", "size", "fingerprint").agg(F.array_sort(F.collect_set("name")).alias("items")))


def _filter(windows: DataFrame, max_bits: int) -> np.ndarray:
    """A bit table in which each fingerprint sets two bits."""
    n_bits = 64
    while n_bits < min(FILTER_BITS * windows.count(), max_bits):
        n_bits *= 2
    places = F.array(F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 32))
    bits = windows.select(F.explode(places).alias("at")).select(F.col("at").bitwiseAND(F.lit(n_bits - 1)).alias("at"))
    cells = bits.groupBy(F.shiftright("at", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, CAST(at & 63 AS INT)))").alias("bits")).toPandas()
    table = np.zeros(n_bits // 64, np.uint64)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _passing(table: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Places of the fingerprints that the filter lets through."""
    passing = np.arange(len(fingerprints))
    for shift in (0, 32):
        at = (fingerprints[passing] >> np.uint64(shift)) & np.uint64(len(table) * 64 - 1)
        passing = passing[(table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1]
    return passing


def _scan(windows: DataFrame, text_col: str, k: int, max_bits: int) -> Column:
    """For each text its number of words and the windows that may be an item's."""
    sizes: Sequence[int] = sorted(r.size for r in windows.select("size").distinct().collect())
    table = windows.sparkSession.sparkContext.broadcast(_filter(windows, max_bits))

    @F.pandas_udf("n_words long, starts array<int>, sizes array<int>, digests array<binary>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        out, chunk, length = [], [], 0

        def flush() -> None:
            joined = b" ".join(chunk)
            starts, ends, hashes = _words(joined)
            begins = np.cumsum([0, *(len(t) + 1 for t in chunk)])
            first = np.searchsorted(starts, begins)
            owners = np.repeat(np.arange(len(chunk)), np.diff(first))
            rows = [(n, [], [], []) for n in np.diff(first).tolist()]
            for size in sizes:
                if len(starts) < size:
                    continue
                at = _passing(table.value, _fingerprints(hashes, size, k))
                at = at[owners[at] == owners[at + size - 1]]
                for doc, word, a, b in zip(owners[at].tolist(), (at - first[owners[at]]).tolist(), starts[at].tolist(), ends[at + size - 1].tolist()):
                    rows[doc][1].append(word)
                    rows[doc][2].append(size)
                    rows[doc][3].append(_digest(joined[a:b]))
            out.extend(rows)

        for text in texts:
            chunk.append((text or b"").translate(_WORD_BYTES))
            length += len(chunk[-1])
            if length >= _CHUNK_BYTES:
                flush()
                chunk, length = [], 0
        flush()
        return pd.DataFrame(out, columns=["n_words", "starts", "sizes", "digests"])

    return scan(text_bytes(text_col))


def _text_key(text: Column) -> Column:
    return F.md5(text.cast("binary"))


def _hit_texts(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """``key, n_words, n_hit, owners`` of the texts that hold windows of items; copies of a text count once."""
    some = scanned.filter(F.size("digests") > 0).dropDuplicates(["key"])
    each = some.select("key", "n_words", F.inline(F.arrays_zip("starts", "sizes", "digests")).alias("start", "size", "digest"))
    hits = each.join(windows.select("digest", _owners().alias("owner")), "digest")
    spans = F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end"))))
    # words of each span beyond the end of those before it
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["end"]).alias("end"), (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n")
        ),
    )["n"]
    found = hits.groupBy("key", "n_words").agg(spans.alias("spans"), F.collect_set("owner").alias("owners"))
    return stored(found.select("key", "n_words", covered.cast("long").alias("n_hit"), "owners"))


def _owners() -> Column:
    """Stands for a set of items, which many windows may share."""
    return F.md5(F.to_json("items"))


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit", min_share: float = MIN_SHARE) -> Column:
    """Whether at least ``min_share`` of a text's words, and one at least, are hit."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) >= F.ceil(F.col(n_words) * F.lit(min_share).cast("decimal(9,6)")))


def benchmark_matches(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    window: int = WINDOW_WORDS, k: int = HASH_WORDS, max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every document, repeated rows and rows without an id too.

    ``n_hit`` counts the words inside any window shared with an item, ``items``
    names the items with such windows in string order.  A null text has no words.
    """
    windows = item_windows(items, window=window, k=k)
    scan = docs.select(F.col(id_col).alias("doc_id"), _text_key(F.col(text_col)).alias("key"), _scan(windows, text_col, k, max_filter_bits).alias("m"))
    scanned = stored(scan.select("doc_id", "key", "m.*"))
    hits = _hit_texts(scanned, windows)
    sets = windows.select(_owners().alias("owner"), "items").dropDuplicates(["owner"])
    named = hits.select("key", "n_hit", F.explode("owners").alias("owner")).join(sets, "owner").groupBy("key", "n_hit").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )
    return scanned.select("doc_id", "key", "n_words").join(stored(named), "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how far test items occur in it."""
    return benchmark_matches(docs, items, id_col, text_col).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"), "items",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """The documents that test items don't contaminate, with all their columns."""
    windows = item_windows(items)
    scanned = docs.select(_text_key(F.col(text_col)).alias("key"), _scan(windows, text_col, HASH_WORDS, MAX_FILTER_BITS).alias("m")).select("key", "m.*")
    found = _hit_texts(scanned, windows).filter(is_contaminated(min_share=min_share)).select("key")
    return docs.join(found, _text_key(docs[text_col]) == found["key"], "left_anti")


def contamination_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
