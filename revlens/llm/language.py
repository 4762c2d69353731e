"""Language of a document by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams of one to three letters,
word ends included, by rank.  A document's own list is held against each
profile: an n-gram costs as many points as it is out of place, one that the
profile lacks costs the most.  The language with the fewest points wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.common import id_remainder, read

PROFILE_NGRAMS = 400
UNDETERMINED = "und"
# Characters whose n-grams are counted at once, which bounds memory for very long texts; a word on the cut counts as two.
_CHUNK = 1 << 20
# Distinct n-grams a task holds before it passes their counts on.
_HELD = 1 << 20


@cache
def _letter() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _ngrams(text: str) -> np.ndarray:
    """Every n-gram of a text as a number: 21 bits a character, 1 for a word's end."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    codes = np.concatenate([[1], np.where(_letter()[codes], codes, 1), [1]])
    codes = codes[(codes != 1) | np.concatenate([[True], codes[:-1] != 1])]
    one, two = codes[codes != 1], codes[:-1] << 21 | codes[1:]
    three = (two[:-1] << 21 | codes[2:])[codes[1:-1] != 1]  # never across a word's end
    return np.concatenate([one, two, three])


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text in ascending order, and how often each occurs."""
    if len(text) <= _CHUNK:
        return np.unique(_ngrams(text), return_counts=True)
    parts = [np.unique(_ngrams(text[i : i + _CHUNK]), return_counts=True) for i in range(0, len(text), _CHUNK)]
    return _summed(parts)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


@dataclass(frozen=True)
class Profiles:
    """Ranks of n-grams by language; ``size`` stands for one that a profile lacks."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 (no better than the next) to 1; ties go to the first by name."""
        grams, counts = count_ngrams(text or "")
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        top = grams[np.lexsort((grams, -counts))[: self.size]]
        place = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where(self.grams[place] == top, self.ranks[:, place], self.size)
        points = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        order = np.argsort(points, kind="stable")
        if len(order) == 1:
            return self.languages[0], 1 - float(points[0]) / (self.size * len(top))
        return self.languages[order[0]], 1 - float(points[order[0]]) / max(float(points[order[1]]), 1.0)


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE_NGRAMS) -> Profiles:
    """Profiles of all languages in ``docs``; rows without a text or a language teach nothing.

    Equally frequent n-grams rank in the order of their characters.  Counts are
    summed in the tasks first; only the profiles reach the driver.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def out() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                grams, n = _summed(parts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

        def count(lang: str, texts: list[str]) -> None:
            held.setdefault(lang, []).append(count_ngrams("\n".join(texts)))
            if len(held[lang]) >= 16:
                held[lang] = [_summed(held[lang])]

        for batch in batches:
            texts: dict[str, list[str]] = {}
            size: dict[str, int] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts.setdefault(lang, []).append(text.as_py())
                size[lang] = size.get(lang, 0) + len(texts[lang][-1])
                if size[lang] >= _CHUNK:
                    count(lang, texts.pop(lang))
                    size[lang] = 0
            for lang, rest in texts.items():
                count(lang, rest)
            if sum(len(g) for parts in held.values() for g, _ in parts) >= _HELD:
                yield from out()
                held.clear()
        yield from out()

    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    summed = known.mapInArrow(counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = summed.withColumn("rank", F.row_number().over(order) - 1).filter(F.col("rank") < size).select("lang", "gram", "rank").collect()
    languages, grams = sorted({r.lang for r in top}), np.array(sorted({r.gram for r in top}), np.int64)
    ranks = np.full((len(languages), len(grams)), size)
    for r in top:
        ranks[languages.index(r.lang), np.searchsorted(grams, r.gram)] = r.rank
    return Profiles(languages, grams, ranks, size)


def language_of(profiles: Profiles, text_col: str = "text") -> Column:
    """``struct<lang, score>`` for a text column; ``und`` for null and texts without a letter."""
    shared = SparkSession.active().sparkContext.broadcast(profiles)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(F.col(text_col))


def predict_languages(docs: DataFrame) -> DataFrame:
    """One row per document with its language, learnt from four fifths of the documents.

    Texts that are null or hold no letter are ``und``.  Rows without an id count as
    learnt from, repeated rows each keep a row.
    """
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    profiles = learn_profiles(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(profiles).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def predict_languages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_languages(read(spark, tables_dir, "documents"))
