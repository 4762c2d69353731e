"""Document quality by a regularised quadratic discriminant.

A text becomes a few transformed statistics: shares of symbols and capitals,
how varied its words are, how often words repeat at once, their mean length.
Each class is a normal distribution over them, whose covariance is shrunk
towards that of both classes together.  The score compares the Mahalanobis
log-densities, computed with Cholesky factors that are made once.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import id_remainder, read, stored, text_bytes

ACCEPT = 0.7
# Weight of the pooled covariance in each class covariance.
SHRINKAGE = 0.6
# Variance every statistic has at least, in units of its pooled variance.
RIDGE = 0.01
STATISTICS = ("symbols", "capitals", "variety", "repeats", "word_length")

_LETTERS = bytes(range(97, 123)) + bytes(range(65, 91)) + bytes(range(128, 256))
_CAPITALS = bytes(range(65, 91))
# ASCII characters that plain prose seldom uses
_SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"


def statistics(text: bytes | None) -> list[float]:
    """The transformed statistics of a text; without words they are those of a single symbol."""
    text = text or b""
    words = text.split()
    if not words:
        text, words = b"#", [b"#"]
    n = len(text)
    letters = n - len(text.translate(None, _LETTERS))
    symbols = n - len(text.translate(None, _SYMBOLS))
    capitals = n - len(text.translate(None, _CAPITALS))
    repeats = sum(map(operator.eq, words, words[1:]))
    return [
        math.log(0.01 + symbols / n),
        math.log(0.05 + capitals / max(letters, 1)),
        # words are drawn from a growing vocabulary: variety is on the scale of logarithms
        math.log(len(set(words)) + 1) / math.log(len(words) + 1),
        math.log(0.02 + repeats / len(words)),
        math.log(n / len(words)),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Means, inverted Cholesky factors and log-densities' constants of both classes, 0 then 1."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics."""
        z = np.einsum("kij,knj->kni", self.whiten, x[None] - self.means[:, None])
        density = self.constants[:, None] - 0.5 * (z**2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def discriminant(n: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
    """The model for each class's row count, sums and sums of products.

    A class without rows takes the distribution of the other; without any rows
    every score is one half.
    """
    d = sums.shape[1]
    total = n.sum()
    if not total:
        return Discriminant(np.zeros((2, d)), np.stack([np.eye(d)] * 2), np.zeros(2))
    means = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], sums.sum(0) / total)
    own = [squares[k] / n[k] - np.outer(means[k], means[k]) if n[k] else np.zeros((d, d)) for k in (0, 1)]
    pooled = (n[0] * own[0] + n[1] * own[1]) / total
    floor = np.diag(RIDGE * np.diag(pooled) + 1e-6)
    whiten, constants = [], []
    for k in (0, 1):
        weight = shrinkage if n[k] else 1.0
        factor = np.linalg.cholesky((1 - weight) * own[k] + weight * pooled + floor)
        whiten.append(np.linalg.inv(factor))
        constants.append(math.log((n[k] + 1) / (total + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.stack(whiten), np.array(constants))


def text_statistics(text_col: str = "text") -> Column:
    """The statistics of a text column, as an array."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return measure(text_bytes(text_col))


def fit(labelled: DataFrame, statistics_col: str = "statistics", label_col: str = "quality") -> Discriminant:
    """Fit to the statistics of all rows labelled 0 or 1; others are left out.  Only sums leave the tasks."""
    d = len(STATISTICS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x = np.array(batch.column(0).to_pylist(), np.float64).reshape(-1, d)
            y = batch.column(1).to_numpy(zero_copy_only=False)
            for k in (0, 1):
                own = x[y == k]
                total[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(total.tolist())], ["label", "sums"])

    label = F.col(label_col).cast("int")
    parts = labelled.filter(label.isin(0, 1)).select(F.col(statistics_col), label.alias("label")).mapInArrow(
        sums, "label long, sums array<double>"
    )
    rows = parts.select("label", F.posexplode("sums").alias("i", "x")).groupBy("label", "i").agg(F.sum("x").alias("x")).collect()
    total = np.zeros((2, 1 + d + d * d))
    for r in rows:
        total[r.label, r.i] = r.x
    return discriminant(total[:, 0], total[:, 1 : 1 + d], total[:, 1 + d :].reshape(2, d, d))


def quality_score(model: Discriminant, measured: Column) -> Column:
    """Score between 0 and 1 for a column of statistics, higher where class 1 is likelier."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(rows.tolist(), np.float64).reshape(-1, len(STATISTICS))))

    return score(measured)


def fit_documents(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", split: int = 4, held_out: int = 2) -> Discriminant:
    """Fit to the labelled documents outside the held-out share.

    ``measured`` has ids and ``statistics``: a few numbers for each document
    meet the labels, never its text.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col("quality").alias("_quality")).filter(
        F.col("_quality").isNotNull() & (id_remainder("_id", split) != held_out)
    )
    return fit(measured.select(F.col(id_col).alias("_id"), "statistics").join(known, "_id"), "statistics", "_quality")


def score_documents(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """One row per document with its score, learnt from three quarters of the labelled ones.

    Null texts score like empty ones.  Rows without an id are scored but never
    learnt from; repeated rows each keep a row.
    """
    measured = stored(docs.select("doc_id", text_statistics().alias("statistics")))
    scored = measured.select("doc_id", quality_score(fit_documents(measured, labels), F.col("statistics")).alias("score"))
    return scored.select(
        "doc_id", F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= accept).cast("int").alias("predicted"),
    )


def keep_accepted(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The documents that score at least ``accept``, with all their columns."""
    model = fit_documents(docs.select("doc_id", text_statistics().alias("statistics")), labels)
    return docs.filter(quality_score(model, text_statistics()) >= accept)


def score_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
