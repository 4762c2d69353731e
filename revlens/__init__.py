"""revlens: batch and streaming analytics of business reviews on Apache Spark.

The library is a set of DataFrame-to-DataFrame functions grouped by layer:

* ``revlens.sources``   – declared schemas, readers (Parquet, JSON Lines, positional CSV)
  and writers (JSON report, ranked CSV, tables).
* ``revlens.functions`` – column expressions shared by several jobs (year parsing,
  city keys, MD5-based integer hashes).
* ``revlens.operators`` – reusable relational, layout, min-hash, set-similarity,
  graph, sketch and feed-merge operators.
* ``revlens.plans``     – the end-to-end jobs, each callable on DataFrames or on a
  folder of Parquet tables.
* ``revlens.streaming`` – Structured Streaming versions of the running reports and
  of the review-feed upsert.
"""

__version__ = "0.1.0"
