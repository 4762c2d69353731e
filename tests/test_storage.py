import os

from revlens.sources.storage import latest_complete, new_version_path
from revlens.streaming.changelog import committed_epochs, read_epochs, write_epoch


def test_replayed_epoch_supersedes_without_deleting(spark, scratch):
    root = os.path.join(scratch, "epochs")
    write_epoch(spark.createDataFrame([("a", 1)], "k string, n bigint"), root, 0)
    first = write_epoch(spark.createDataFrame([("a", 2)], "k string, n bigint"), root, 1)
    again = write_epoch(spark.createDataFrame([("a", 3)], "k string, n bigint"), root, 1)
    # an attempt that never committed is ignored
    os.makedirs(new_version_path(os.path.join(root, "epoch=1"), "attempt").replace("attempt=", "attempt=~"))
    assert committed_epochs(spark, root) == [0, 1]
    rows = sorted((r["epoch"], r["n"]) for r in read_epochs(spark, root).collect())
    assert rows == [(0, 1), (1, 3)]
    assert os.path.exists(first) and os.path.exists(again)


def test_latest_complete_skips_partial_versions(spark, scratch):
    root = os.path.join(scratch, "versions")
    done = new_version_path(root)
    spark.range(3).write.parquet(done)
    partial = new_version_path(root)
    os.makedirs(partial)  # a version whose write never committed
    assert latest_complete(spark, root) == done


def test_reading_before_any_epoch_is_a_clear_error(spark, scratch):
    import pytest

    from revlens.streaming.changelog import read_last_epoch

    with pytest.raises(FileNotFoundError, match="no committed epoch"):
        read_last_epoch(spark, os.path.join(scratch, "nothing-here"))
