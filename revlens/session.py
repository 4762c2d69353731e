"""Session helpers: a configured session for command-line jobs and the
reliable checkpoint folder.

Checkpoints go to the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system); the library never picks a machine-local folder.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution (partition coalescing
# and skew-join splitting), UTC dates, checkpoint files removed once their
# data is no longer referenced, and no web UI.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # keys of long-running streams are kept on disk rather than in executor memory
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "revlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) first, then
    the session's default streaming checkpoint location; both name shared
    storage on a cluster.
    """
    d = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    )
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on the cluster's shared file system"
        )
    return d


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint(eager=True)


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` in executor memory (spilling to disk) for the duration of a job.

    For inputs a job reads several times, such as parsed JSON Lines; a lost
    executor's blocks are recomputed from the source.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
