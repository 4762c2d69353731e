"""Exactly-once, write-once sinks for streaming micro-batches.

``foreachBatch`` hands every micro-batch an epoch id that Spark reuses when
it replays a batch after a failure.  Each attempt at an epoch is written to
a new folder ``<root>/epoch=<id>/attempt=<time>-<random>``; an attempt
counts once committed, and readers take the newest committed attempt of
each epoch.  A replayed epoch therefore supersedes its earlier attempt
without anything being deleted, and a replay never adds to the result.
Readers take, for every key, the row of the latest epoch that changed it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import checkpoint_dir
from revlens.sources.storage import latest_complete, new_version_path, subfolders

EPOCH = "epoch"
ATTEMPT = "attempt"


def _epoch_root(root: str, epoch_id: int) -> str:
    return f"{root.rstrip('/')}/{EPOCH}={epoch_id}"


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> str:
    """Write one attempt at an epoch; returns its folder."""
    out = new_version_path(_epoch_root(root, epoch_id), ATTEMPT)
    df.write.mode("errorifexists").parquet(out)
    return out


def epoch_writer(root: str):
    """A ``foreachBatch`` function writing each micro-batch as an attempt at its epoch."""

    def write(df: DataFrame, epoch_id: int) -> None:
        write_epoch(df, root, epoch_id)

    return write


def epoch_path(spark: SparkSession, root: str, epoch_id: int) -> str | None:
    """The newest committed attempt at ``epoch_id``, or None."""
    return latest_complete(spark, _epoch_root(root, epoch_id), ATTEMPT)


def committed_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """Epoch id -> newest committed attempt, for every epoch that has one."""
    chosen = {}
    for e in sorted(int(x) for x in subfolders(spark, root, EPOCH)):
        path = epoch_path(spark, root, e)
        if path is not None:
            chosen[e] = path
    return chosen


def committed_epochs(spark: SparkSession, root: str) -> list[int]:
    """Epochs with at least one committed attempt, ascending."""
    return list(committed_attempts(spark, root))


def read_epochs(spark: SparkSession, root: str) -> DataFrame:
    """The chosen attempt of every committed epoch, with an ``epoch`` column."""
    paths = list(committed_attempts(spark, root).values())
    return spark.read.option("basePath", root).parquet(*paths).drop(ATTEMPT)


def read_latest_per_key(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """For every key, the value columns of the latest epoch that changed it."""
    df = read_epochs(spark, root)
    values = [c for c in df.columns if c not in keys and c != EPOCH]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(EPOCH)).alias("v")
    )
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in values])


def read_last_epoch(spark: SparkSession, root: str) -> DataFrame:
    """The full output of the latest committed epoch."""
    attempts = committed_attempts(spark, root)
    if not attempts:
        raise FileNotFoundError(f"no committed epoch under {root}")
    return spark.read.parquet(attempts[max(attempts)])


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one streaming run under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/revlens-streams/{name}-{uuid.uuid4().hex}"


def run_to_end(stream_writer, checkpoint: str, timeout_s: float | None = None):
    """Start a query that consumes everything available, then stops; wait for it."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("streaming query did not finish in time")
    if query.exception():
        raise query.exception()
    return query
