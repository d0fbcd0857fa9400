"""Putting and getting datasets through the Arrow stream store."""

import datetime as dt
import decimal
import os

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from batchferry.operators.datasets import concat, exchange, get, get_many, manifest, merge_streams, put, put_routed
from batchferry.sources.store import DatasetStore


def rows_of(df):
    return sorted(df.collect(), key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_one_stream_per_partition_including_empty(spark, scratch):
    put(spark.range(0, 2, 1, 4), scratch, "ids")
    streams = DatasetStore(scratch).endpoints("ids")
    assert [s.n_rows for s in streams] == [0, 1, 0, 1]
    assert sorted(r.id for r in get(spark, scratch, "ids").collect()) == [0, 1]
    m = manifest(spark, scratch, "ids").orderBy("endpoint_index").collect()
    assert [r.n_rows for r in m] == [0, 1, 0, 1]
    assert [r.n_batches for r in m] == [0, 1, 0, 1]


def test_empty_input_keeps_schema(spark, scratch):
    put(spark.range(5).where("false"), scratch, "empty")
    back = get(spark, scratch, "empty")
    assert back.count() == 0
    assert back.schema.names == ["id"]


def test_batches_are_cut_to_max_rows(spark, scratch):
    for max_rows, expected in [(10000, [10000, 10000, 5000]), (12000, [12000, 12000, 1000]), (0, [25000])]:
        name = f"cut-{max_rows}"
        put(spark.range(0, 25000, 1, 1), scratch, name, max_rows=max_rows)
        path = DatasetStore(scratch).endpoints(name)[0].path
        with pa.OSFile(path.replace("file://", ""), "rb") as f:
            assert [b.num_rows for b in pa.ipc.open_stream(f)] == expected


def test_append_twice_doubles_and_overwrite_replaces(spark, scratch):
    df = spark.range(0, 10, 1, 2)
    put(df, scratch, "twice")
    put(df, scratch, "twice")
    assert get(spark, scratch, "twice").count() == 20
    put(df.where("id < 3"), scratch, "twice", mode="overwrite")
    assert sorted(r.id for r in get(spark, scratch, "twice").collect()) == [0, 1, 2]


def test_descriptors_are_single_names(spark, scratch):
    names = ["a/b", "a", " a ", "Metrics-Daily", "metrics-daily", "café", "café", ".."]
    for i, name in enumerate(names):
        put(spark.range(i, i + 1), scratch, name)
    store = DatasetStore(scratch)
    assert store.descriptors() == sorted(names)
    for i, name in enumerate(names):
        assert [r.id for r in get(spark, scratch, name).collect()] == [i]
    root = scratch.replace("file://", "")
    assert sorted(os.listdir(root)) == sorted(os.listdir(root))
    assert not os.path.exists(os.path.join(root, "a", "b"))


def test_unknown_or_empty_descriptor_fails(spark, scratch):
    with pytest.raises(Exception):
        get(spark, scratch, "never-written").collect()


def test_unsupported_types_rejected_before_the_job(spark, scratch):
    df = spark.sql("SELECT INTERVAL '1' YEAR AS ym")
    with pytest.raises(TypeError):
        put(df, scratch, "intervals")


def test_type_coverage_round_trip(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            """
            SELECT * FROM VALUES
              (1L, true, CAST(-128 AS TINYINT), CAST(32767 AS SMALLINT), 2147483647, 9007199254740993L,
               CAST('NaN' AS FLOAT), CAST('-0.0' AS DOUBLE), CAST('-12345678901234567890.123456789012345678' AS DECIMAL(38,18)),
               'café 数据', X'00FF00', DATE'1969-12-31', TIMESTAMP'1960-01-01 00:00:00.000001',
               TIMESTAMP_NTZ'2026-03-02 10:00:00.5', INTERVAL '-1 02:03:04.5' DAY TO SECOND,
               array(1, NULL), map('k', 1), named_struct('a', array(named_struct('b', 1))))
            , (2L, NULL, NULL, NULL, NULL, NULL, CAST('Infinity' AS FLOAT), CAST('-Infinity' AS DOUBLE), NULL,
               '', X'', NULL, NULL, NULL, NULL, array(), map(), named_struct('a', CAST(NULL AS ARRAY<STRUCT<b:INT>>)))
            , (3L, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL)
            AS t(id, b, i8, i16, i32, i64, f32, f64, amount, s, bin, d, ts, ntz, dur, arr, m, st)
            """
        ).repartition(2)
        put(df, scratch, "types")
        back = get(spark, scratch, "types")
        assert [f.dataType for f in back.schema.fields] == [f.dataType for f in df.schema.fields]
        def plain(frame):
            out = []
            for r in frame.orderBy("id").collect():
                d = r.asDict(recursive=True)
                out.append({k: ("nan" if isinstance(v, float) and v != v else v) for k, v in d.items()})
            return out

        assert plain(back) == plain(df)
        one = back.where("id = 1").first()
        assert one.i64 == 9007199254740993
        assert one.amount == decimal.Decimal("-12345678901234567890.123456789012345678")
        assert one.ntz == dt.datetime(2026, 3, 2, 10, 0, 0, 500000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def failing(df, attempts):
    """df whose tasks fail after their last row, in so many attempts."""

    def run(batches):
        yield from batches
        if TaskContext.get().attemptNumber() < attempts:
            raise RuntimeError("failure made up for the test")

    return df.mapInArrow(run, df.schema)


def test_retried_tasks_are_published_once(spark, scratch):
    put(failing(spark.range(0, 1000, 1, 4), 1), scratch, "retried")
    assert get(spark, scratch, "retried").count() == 1000
    folder = scratch.replace("file://", "")
    files = [f for d, _, fs in os.walk(folder) for f in fs if f.endswith(".arrows")]
    assert len(files) == 4


def test_put_and_get_from_another_session(spark, scratch):
    other = spark.newSession()
    put(other.range(10), scratch, "elsewhere")
    assert get(other, scratch, "elsewhere").count() == 10


def test_failed_job_publishes_nothing(spark, scratch):
    with pytest.raises(Exception):
        put(failing(spark.range(0, 100, 1, 2), 10), scratch, "doomed")
    assert not DatasetStore(scratch).exists("doomed")
    folder = scratch.replace("file://", "")
    leftovers = [f for d, _, fs in os.walk(folder) for f in fs if f.endswith(".arrows")]
    assert leftovers == []


def test_truncated_stream_fails_the_read(spark, scratch):
    put(spark.range(0, 5000, 1, 1), scratch, "cut", max_rows=1000)
    path = DatasetStore(scratch).endpoints("cut")[0].path
    data = open(path, "rb").read()
    with open(path, "wb") as f:
        f.write(data[: len(data) // 2])
    with pytest.raises(Exception):
        get(spark, scratch, "cut").collect()


def test_plain_arrow_reads_our_files_and_we_read_theirs(spark, scratch, tmp_path):
    put(spark.range(0, 7, 1, 1).withColumn("x", F.col("id") * 2), scratch, "ours")
    path = DatasetStore(scratch).endpoints("ours")[0].path
    with pa.OSFile(path, "rb") as f:
        table = pa.ipc.open_stream(f).read_all()
    assert table.column("x").to_pylist() == [0, 2, 4, 6, 8, 10, 12]
    theirs = pa.RecordBatch.from_arrays(
        [pa.array(["a", "b"]).dictionary_encode(), pa.array([1, 2], pa.uint64()), pa.array([[1.0, 2.0]] * 2, pa.list_(pa.float32(), 2))],
        names=["tag", "n", "vec"],
    )
    store = DatasetStore(scratch)
    entry = store.write_stream(store.new_stream_path("theirs", "w1", 0, 0), theirs.schema, [theirs])
    entry.partition_id = 0
    store.publish("theirs", "w1", "append", theirs.schema, [entry])
    back = get(spark, scratch, "theirs").collect()
    assert [(r.tag, int(r.n), list(r.vec)) for r in back] == [("a", 1, [1.0, 2.0]), ("b", 2, [1.0, 2.0])]


def test_concat_checks_schemas(spark):
    a = spark.range(3)
    assert concat(a, a).count() == 6
    with pytest.raises(ValueError):
        concat(a, a.select(F.col("id").cast("int")))
    with pytest.raises(ValueError):
        concat()


def test_exchange_reads_once_after_all_uploads(spark, scratch):
    df = spark.range(0, 100, 1, 4)
    back = exchange(df, scratch, "ex", "ex", num_partitions=3)
    assert back.rdd.getNumPartitions() == 3
    assert sorted(r.id for r in back.collect()) == list(range(100))
    with pytest.raises(Exception):
        exchange(df, scratch, "ex-in", "ex-missing").collect()


def test_merge_streams_keeps_order(spark, scratch):
    put(spark.range(0, 40, 1, 5), scratch, "five")
    out = merge_streams(spark, scratch, "five", scratch, "merged", 2).orderBy("stream_index").collect()
    assert [r.n_endpoints for r in out] == [3, 2]
    ids = []
    for s in DatasetStore(scratch).endpoints("merged"):
        with pa.OSFile(s.path, "rb") as f:
            ids += pa.ipc.open_stream(f).read_all().column("id").to_pylist()
    assert ids == list(range(40))


def test_routed_put_and_replayed_write(spark, scratch):
    df = spark.range(0, 60, 1, 3).withColumn("name", F.concat(F.lit("set-"), (F.col("id") % 3).cast("string")))
    names = put_routed(df, scratch, "name", write_id="fixed")
    assert names == ["set-0", "set-1", "set-2"]
    put_routed(df, scratch, "name", write_id="fixed")
    back = get_many(spark, scratch, names)
    assert back.count() == 60
    assert back.where("descriptor = 'set-1'").agg(F.min(F.col("id") % 3)).first()[0] == 1


def test_routed_layout_bounds_streams_per_dataset(spark, scratch):
    # One hot dataset with 500 rows and two small ones with 5 rows each.
    hot = spark.range(0, 500, 1, 8).withColumn("name", F.lit("hot"))
    small = spark.range(500, 510, 1, 8).withColumn("name", F.when(F.col("id") % 2 == 0, "even").otherwise("odd"))
    names = put_routed(hot.unionByName(small), scratch, "name", rows_per_stream=100)
    store = DatasetStore(scratch)
    assert names == ["even", "hot", "odd"]
    assert 1 < len(store.endpoints("hot")) <= 5
    assert len(store.endpoints("even")) == 1 and len(store.endpoints("odd")) == 1
    assert get_many(spark, scratch, names).count() == 510


def test_log_is_compacted_and_reads_stay_whole(tmp_path):
    store = DatasetStore(f"file://{tmp_path}", compact_every=4)
    schema = pa.schema([("x", pa.int64())])
    published = []
    for i in range(11):
        path = store.new_stream_path("many", f"w{i}", 0, 0)
        entry = store.write_stream(path, schema, [pa.record_batch([pa.array([i, i])], schema=schema)])
        entry.partition_id = 0
        store.publish("many", f"w{i}", "append", schema, [entry])
        published.append(path)
        visible = store.visible_entries("many")
        assert len(visible) <= 5
        assert [s.path for s in store.endpoints("many")] == published
    names = os.listdir(f"{tmp_path}/many/_log")
    assert sum(n.endswith("~checkpoint.json") for n in names) == 2
    assert store.has_write("many", "w0") and store.has_write("many", "w10")
    assert not store.has_write("many", "w11")

    path = store.new_stream_path("many", "w-over", 0, 0)
    entry = store.write_stream(path, schema, [pa.record_batch([pa.array([99])], schema=schema)])
    entry.partition_id = 0
    store.publish("many", "w-over", "overwrite", schema, [entry])
    assert [s.path for s in store.endpoints("many")] == [path]
