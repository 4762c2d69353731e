"""Spelling variants: groups the words of a corpus that differ by one letter.

Near words are found by asymmetric chunks.  One word is cut into two disjoint
chunks, the other gives its grams at the places where such a chunk can stand.  A
single edit leaves one chunk whole, moved by one place at most, so two near words
share a key.  A chunk alone would be common among many words; but the edit also
leaves one half of the broken chunk whole, and the key holds that half as well.
Words that share a key are then compared letter by letter inside the join, so
only near words leave it.

Each task counts its words before anything is shuffled, and all later steps are
DataFrame functions over the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import stored, text_bytes

MIN_CHARS = 5
MIN_COUNT = 3
# A word's form must be so many times as frequent as the word.
FORM_RATIO = 2
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# A task passes its counts on when it has seen so many words.
TASK_WORDS = 500_000


def lower_ascii(text: bytes | None) -> str:
    """A text with A-Z, and no other letters, in lower case; empty for null."""
    return (text or b"").lower().decode("utf-8", "replace")


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the words of at least ``min_chars`` letters that occur ``min_count`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counts() -> pa.RecordBatch:
            words = [w for w in seen if len(w) >= min_chars]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([seen[w] for w in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(LETTERS.findall(lower_ascii(text.as_py())))
                if len(seen) > TASK_WORDS:
                    yield counts()
                    seen.clear()
        yield counts()

    counted = docs.select(text_bytes(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _keys(length: Column) -> Column:
    """What ``word`` shares with a near word of ``length`` letters that is cut into chunks.

    One key for each half of each chunk: all letters but those of that half.
    """
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    word = F.col("word")

    def key(i: int) -> Column:
        start, after = cuts[i].cast("int"), (length - cuts[i + 1]).cast("int")
        head = F.substring(word, F.lit(1), start)
        # letters behind the edit keep their distance from the end
        tail = F.substring(word, F.length(word) - after + 1, after)
        return F.xxhash64(length, F.lit(i), head, tail)

    return F.array(*(key(i) for i in range(4)))


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: the pairs of words of ``word, n`` that are one inserted, deleted or replaced letter apart, each once."""
    size = F.length("word")
    chunks = words.select("word", "n", F.explode(_keys(size)).alias("key"))
    grams = words.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.concat(_keys(size), _keys(size - 1))).alias("key")
    )
    longer = F.length("near") > F.length("word")
    one_edit = (longer | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1)
    # the keys are many times what Spark expects from the stored words, so they must not be broadcast
    return chunks.join(grams.hint("merge"), "key").filter(one_edit).select("word", "n", "near", "near_n").distinct()


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every word of ``word, n`` with each of its near words."""
    pairs = stored(near_pairs(words))
    back = pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select("word", "near", "near_n").unionByName(back)


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``word, form``: the last word that its forms lead to.

    Each round doubles the steps taken.  Forms must not lead in a circle.
    """
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.filter("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every counted word of the texts.

    A word's form is its most frequent near word, the first in code-point order
    among equals, if that is ``FORM_RATIO`` times as frequent as the word; else
    null.  Its root is where its forms lead, itself without one.  Null and empty
    texts have no words, repeated rows count each time.
    """
    words = stored(count_words(docs, text_col, min_chars, min_count))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    found = words.join(best.hint("merge"), "word", "left").withColumn("form_n", -F.col("best.less"))
    has_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    variants = stored(found.select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("form_n")).alias("form_n"),
    ))
    roots = follow_forms(variants.filter("form IS NOT NULL"))
    return variants.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
