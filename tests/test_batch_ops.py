"""User functions over batches, payload encoding, pandas and tensor feeds."""


import pyarrow as pa
import pytest
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from batchferry.functions.ipc import encode_stream
from batchferry.operators.batches import (
    decode_batches,
    encode_batches,
    map_batches,
    map_batches_with_index,
    map_pandas,
    map_tensors,
)

BIG = 9007199254740993


def small_rows(spark):
    # Rows with nulls, NaN, -0.0, a repeat and an id above 2^53.
    return spark.createDataFrame(
        [(BIG, None, float("nan")), (2, 1, -0.0), (2, 1, -0.0), (3, 0, None), (-5, 7, 1.5)],
        "rec_id bigint, label bigint, data double",
    ).repartition(2)


def key(r):
    return tuple("nan" if isinstance(v, float) and v != v else v for v in r)


def test_encode_decode_round_trip(spark):
    df = small_rows(spark)
    encoded = encode_batches(df, max_rows=1)
    assert encoded.count() == 5
    back = decode_batches(encoded, "payload", df.schema)
    assert sorted(map(key, back.collect())) == sorted(map(key, df.collect()))


def test_encode_layout(spark):
    df = spark.range(0, 25, 1, 1).repartition(1)
    sizes = [r.n_rows for r in encode_batches(df, max_rows=10).orderBy("batch_index").collect()]
    assert sizes == [10, 10, 5]
    assert encode_batches(spark.range(0), 10).count() == 0


def test_decode_widens_and_matches_by_name(spark):
    b = pa.RecordBatch.from_arrays([pa.array([1.5]), pa.array([7], pa.int32()), pa.array([1])], names=["data", "label", "rec_id"])
    df = spark.createDataFrame([(bytearray(encode_stream(b.schema, [b])),), (None,)], "payload binary")
    schema = StructType.fromDDL("rec_id bigint, label bigint, data double")
    assert [tuple(r) for r in decode_batches(df, "payload", schema).collect()] == [(1, 7, 1.5)]


def test_decode_fails_on_corrupt_or_off_schema(spark):
    schema = StructType.fromDDL("rec_id bigint")
    b = pa.RecordBatch.from_arrays([pa.array([1])], names=["other"])
    # Made-up corrupt bytes for the test.
    for payload in [b"\x00\x01garbage", encode_stream(b.schema, [b])]:
        df = spark.createDataFrame([(bytearray(payload),)], "payload binary")
        with pytest.raises(Exception):
            decode_batches(df, "payload", schema).collect()


def test_map_batches_binds_by_name_and_runs_on_empty_partitions(spark):
    calls = spark.sparkContext.accumulator(0)

    def fn(batches):
        calls.add(1)
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(["x"] * b.num_rows)], names=["id", "tag"]).select(["tag", "id"])

    out = map_batches(spark.range(0, 2, 1, 4), fn, StructType.fromDDL("id bigint, tag string")).collect()
    assert sorted(tuple(r) for r in out) == [(0, "x"), (1, "x")]
    assert calls.value == 4


def test_map_batches_with_index(spark):
    from pyspark.sql import functions as F

    df = spark.range(0, 40).repartitionById(4, F.pmod("id", F.lit(4)).cast("int"))

    def fn(index, batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array([index] * b.num_rows, pa.int32())], names=["id", "p"])

    out = map_batches_with_index(df, fn, StructType([StructField("id", LongType()), StructField("p", IntegerType())])).collect()
    assert all(r.p == r.id % 4 for r in out) and len(out) == 40


def test_map_pandas_keeps_integers_exact(spark):
    def fn(frames):
        for f in frames:
            yield f.assign(label=f["label"] + 1)

    out = map_pandas(small_rows(spark), fn, StructType.fromDDL("rec_id bigint, label bigint, data double")).collect()
    by_id = {r.rec_id: r for r in out}
    assert BIG in by_id and by_id[BIG].label is None
    assert by_id[-5].label == 8


def test_map_tensors_shapes_and_errors(spark):
    df = spark.createDataFrame([(i, [float(i)] * 3) for i in range(10)], "id bigint, v array<float>").repartition(1)
    schema = StructType.fromDDL("n int, width int, first bigint")

    def fn(tensors):
        for t in tensors:
            assert t["v"].shape[1] == 3 and t["id"].shape == (t["v"].shape[0],)
            yield {"n": [t["v"].shape[0]], "width": [t["v"].shape[1]], "first": [int(t["id"][0])]}

    out = sorted(tuple(r) for r in map_tensors(df.sortWithinPartitions("id"), fn, schema, ["id", "v"], 4).collect())
    assert out == [(2, 3, 8), (4, 3, 0), (4, 3, 4)]
    for bad in (
        spark.createDataFrame([(1, None)], "id bigint, v array<float>"),
        spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "id bigint, v array<float>").repartition(1),
        spark.createDataFrame([(1, "a")], "id bigint, v string"),
    ):
        with pytest.raises(Exception):
            map_tensors(bad, fn, schema, ["id", "v"], 4).collect()

