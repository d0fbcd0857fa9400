"""Following a dataset as a stream: restarts, late writes, failures and overwrites."""

import pytest

from batchferry.operators.datasets import put
from batchferry.streaming.jobs import follow_dataset


def keys(spark, out):
    return sorted(r.k for r in spark.read.parquet(f"{out}/rows").collect())


def test_every_write_arrives_once(spark, tmp_path):
    location, out = f"file://{tmp_path}/store", f"file://{tmp_path}/out"
    for start in (0, 10):
        put(spark.range(start, start + 10, 1, 3).withColumnRenamed("id", "k"), location, "a")
    follow_dataset(spark, location, "a", out)
    assert keys(spark, out) == list(range(20))
    follow_dataset(spark, location, "a", out)
    with pytest.raises(Exception):
        # A write that fails after its first rows.
        put(spark.range(20, 30, 1, 3).selectExpr("if(id < 28, id, raise_error('stop')) as k"), location, "a")
    put(spark.range(0, 2).withColumnRenamed("id", "k"), location, "a")
    put(spark.range(0).withColumnRenamed("id", "k"), location, "a")
    follow_dataset(spark, location, "a", out)
    assert keys(spark, out) == sorted([*range(20), 0, 1])
    afresh = f"file://{tmp_path}/afresh"
    follow_dataset(spark, location, "a", afresh)
    assert keys(spark, afresh) == keys(spark, out)


def test_overwritten_datasets_must_be_followed_anew(spark, tmp_path):
    location, out = f"file://{tmp_path}/store", f"file://{tmp_path}/out"
    put(spark.range(5).withColumnRenamed("id", "k"), location, "a")
    follow_dataset(spark, location, "a", out)
    put(spark.range(3).withColumnRenamed("id", "k"), location, "a", mode="overwrite")
    with pytest.raises(Exception, match="overwritten"):
        follow_dataset(spark, location, "a", out)
    follow_dataset(spark, location, "a", f"file://{tmp_path}/afresh")
    assert keys(spark, f"file://{tmp_path}/afresh") == [0, 1, 2]
