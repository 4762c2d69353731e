"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames of documents, embeddings or
conversations, and a function of (spark, tables_dir) that applies it to a
folder of Parquet tables.
"""
