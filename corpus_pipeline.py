"""Prepare a training corpus: from raw documents to token files.

Each stage is a function of (spark, docs, tables_dir).  It works on what the
stage before it kept, which is written as Parquet and read again; all but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import decontaminate, mixing, quality, simhash, token_files
from revlens.llm.common import read, stored

# Part of the accepted tokens that the mix keeps.
MIX_SHARE = 0.8


def accept_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier learnt from the quality labels accepts."""
    return quality.keep_accepted(docs, read(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no notable part of the benchmark's test items."""
    return decontaminate.drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A mix of sources in which a large one doesn't crowd out the others; no document comes twice."""
    chosen = mixing.mix_sources(docs, mixing.source_levels(), MIX_SHARE, mixing.LANGUAGE_WEIGHTS)
    return chosen.select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mix; returns their index: where each document starts, its length and checksum."""
    return token_files.token_index(docs)


STAGES = [
    ("quality classifier", accept_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("mixing sources to target weights", mix_to_weights),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
