"""The demo: a parity label and a seeded random feature are put as one
dataset, and what is read back equals what was put as rows, as pandas frames
and as tensors."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchferry.operators.batches import map_pandas, map_tensors
from batchferry.operators.datasets import get, put


def test_demo_round_trip_as_rows_frames_and_tensors(spark, scratch):
    demo = spark.range(0, 10, 1, 2).select((F.col("id") % 2).alias("label"), F.rand(5).alias("data")).cache()
    put(demo, scratch, "labelled-rows")
    back = get(spark, scratch, "labelled-rows", schema=demo.schema)
    expected = sorted(tuple(r) for r in demo.collect())
    assert sorted(tuple(r) for r in back.collect()) == expected

    def identity(frames):
        yield from frames

    frames = map_pandas(back, identity, StructType.fromDDL("label bigint, data double")).collect()
    assert sorted(tuple(r) for r in frames) == expected

    def as_rows(tensors):
        for t in tensors:
            assert t["label"].dtype == np.int64 and t["data"].dtype == np.float64
            yield {"label": t["label"], "data": t["data"]}

    tensors = map_tensors(back, as_rows, StructType.fromDDL("label bigint, data double"), ["label", "data"], 3).collect()
    assert sorted(tuple(r) for r in tensors) == expected
    assert sum(1 for label, _ in expected if label == 0) == 5


def test_expected_schema_mismatch_fails(spark, scratch):
    put(spark.range(3), scratch, "ids")
    with pytest.raises(ValueError):
        get(spark, scratch, "ids", schema=StructType.fromDDL("id int"))
