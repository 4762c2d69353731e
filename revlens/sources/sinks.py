"""Writers for reports, ranked CSV files and tables.

Writers never delete: each call writes a new version folder under the
target (see :mod:`revlens.sources.storage`) and returns its path.  The
newest complete version is the current output
(:func:`revlens.sources.storage.latest_output`), so a rerun supersedes an
earlier or partial write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.sources.storage import new_version_path


def pairs_as_json_lists(col: str | Column) -> Column:
    """Turn ``ARRAY<STRUCT<id, n>>`` into ``[[id, n], ...]`` for a JSON report."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(
        c,
        lambda x: F.array(x["id"].cast("variant"), x["n"].cast("variant")),
    )


def write_json_report(report: DataFrame, path: str) -> str:
    """Write a one-row report as a single JSON object in one file; returns its folder."""
    out = new_version_path(path)
    report.coalesce(1).write.mode("errorifexists").json(out)
    return out


def write_ranked_csv(
    df: DataFrame, path: str, order_by: list[Column | str], single_file: bool = False
) -> str:
    """Write all rows with a header, in the given order, as CSV under ``path``.

    A range-partitioned sort keeps the rows globally ordered across part files
    (part-00000 holds the first rows) without moving all rows to one task.
    ``single_file=True`` merges the sorted partitions, in order, into one file;
    meant for small results such as a city ranking, since one task writes it.
    Values holding the delimiter are quoted; spaces are written as they are.
    """
    ordered = df.orderBy(*order_by)
    if single_file:
        ordered = ordered.coalesce(1)
    out = new_version_path(path)
    (
        ordered.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out)
    )
    return out


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a DataFrame as a new Parquet version under ``path``; returns its folder."""
    out = new_version_path(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out)
    return out
