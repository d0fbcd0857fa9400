"""A write in parts that fails half-way and is taken up again."""

import pytest
from pyspark.sql import functions as F

from batchferry.operators.datasets import get
from batchferry.operators.resume import attempts, put_parts
from batchferry.sources.store import DatasetStore


def test_only_unfinished_parts_are_sent_again(spark, tmp_path, monkeypatch):
    location = f"file://{tmp_path}/store"
    rows = spark.range(0, 1000, 1, 4).withColumn("part", F.col("id") % 8)

    def stop(*_):
        raise KeyboardInterrupt

    # The first run stops with three finished parts.
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DatasetStore, "publish", stop)
        put_parts(rows.where("part < 3"), location, "ids", "part", "w")
    assert attempts(location, "ids", "w") == {0: 1, 1: 1, 2: 1}
    assert not DatasetStore(location).exists("ids")

    assert put_parts(rows, location, "ids", "part", "w") == [3, 4, 5, 6, 7]
    assert attempts(location, "ids", "w") == {p: 1 for p in range(8)}
    stored = get(spark, location, "ids")
    assert stored.columns == ["id"] and sorted(r.id for r in stored.collect()) == list(range(1000))
    assert put_parts(rows, location, "ids", "part", "w") == []


def test_a_failed_part_is_tried_again_with_the_next_number(spark, tmp_path):
    location = f"file://{tmp_path}/store"
    rows = spark.range(0, 100, 1, 2).withColumn("part", F.lit(5))
    folder = tmp_path / "store" / "ids" / "_parts" / "w"
    folder.mkdir(parents=True)
    # Made up for the test: two attempts that never finished.
    (folder / "begun-5-1").write_text("{}")
    (folder / "begun-5-2").write_text("{}")
    assert put_parts(rows, location, "ids", "part", "w") == [5]
    assert attempts(location, "ids", "w") == {5: 3}
    assert get(spark, location, "ids").count() == 100


def test_rows_without_a_part_are_an_error(spark, tmp_path):
    rows = spark.range(3).withColumn("part", F.lit(None).cast("long"))
    with pytest.raises(Exception, match="needs a part"):
        put_parts(rows, f"file://{tmp_path}/store", "ids", "part", "w")
