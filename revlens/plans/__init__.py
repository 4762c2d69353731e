"""End-to-end jobs.  Each module offers DataFrame-level functions, their
``*_from_tables(spark, tables_dir)`` forms over a folder of Parquet tables,
and DuckDB statements stating what the exact jobs return."""
