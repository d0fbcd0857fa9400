"""Stops and restarts of the streaming jobs, and the upsert laws."""

import os

import pyarrow.parquet as pq
import pytest

import bruteforce
import compare
from batchferry.operators.upserts import merge_latest, read_current
from batchferry.plans import tables
from batchferry.streaming import jobs

SPLIT_JOBS = [
    ("records", "stream_put_records"),
    ("records", "stream_dedup_records"),
    ("records", "stream_window_counts"),
    ("records", "stream_late_rows_quarantine"),
    ("uploads", "stream_upload_status"),
    ("endpoints", "stream_endpoint_registry"),
]


def split_copy(src_dir, dst_dir, table, parts):
    """A copy of the tables where `table` is a folder of `parts` files; returns a
    function adding the next part."""
    if os.path.islink(f"{dst_dir}/{table}.parquet"):
        os.unlink(f"{dst_dir}/{table}.parquet")
    for name in os.listdir(src_dir):
        if name != f"{table}.parquet" and not os.path.lexists(f"{dst_dir}/{name}"):
            os.symlink(f"{src_dir}/{name}", f"{dst_dir}/{name}")
    data = pq.read_table(f"{src_dir}/{table}.parquet")
    folder = f"{dst_dir}/{table}.parquet"
    os.makedirs(folder)
    size = -(-data.num_rows // parts)
    pieces = [data.slice(i * size, size) for i in range(parts)]
    state = {"next": 0}

    def add():
        i = state["next"]
        pq.write_table(pieces[i], f"{folder}/part-{i:03d}.parquet")
        state["next"] += 1

    return add


@pytest.mark.parametrize("table,name", SPLIT_JOBS)
def test_restarts_give_the_same_result(spark, odd, tmp_path, table, name):
    staged = tmp_path / "tables"
    staged.mkdir()
    add = split_copy(odd, str(staged), table, 3)
    out_dir = f"file://{tmp_path}/out"
    job = getattr(jobs, name)
    add()
    job(spark, str(staged), out_dir=out_dir).count()
    add()
    add()
    job(spark, str(staged), out_dir=out_dir).count()
    final = job(spark, str(staged), out_dir=out_dir)
    cols, rows = compare.duck(odd, tables.sql_text(name))
    assert final.columns == cols
    problem = compare.diff(final, rows)
    assert not problem, problem


@pytest.mark.parametrize("first", ["uploads", "payloads"])
def test_deliveries_match_whichever_stream_is_first(spark, odd, tmp_path, first):
    staged, out_dir = tmp_path / "tables", f"file://{tmp_path}/out"
    staged.mkdir()
    add = {t: split_copy(odd, str(staged), t, 2) for t in ("uploads", "payloads")}
    second = next(t for t in add if t != first)
    # The other table's folder has no files of its own in the first run.
    pq.write_table(pq.read_table(f"{odd}/{second}.parquet").slice(0, 0), staged / f"{second}.parquet" / "none.parquet")
    for table in (first, second, second, first):
        add[table]()
        final = jobs.stream_upload_delivery(spark, str(staged), out_dir=out_dir)
    assert not compare.diff(final, compare.duck(odd, tables.sql_text("stream_upload_delivery"))[1])


def test_upsert_is_idempotent_and_order_free(spark, odd, tmp_path):
    rec = spark.read.parquet(f"{odd}/records.parquet")
    once = f"file://{tmp_path}/once"
    merge_latest(spark, rec, once)
    expected = read_current(spark, once).collect()
    merge_latest(spark, rec, once)
    assert compare.as_multiset(read_current(spark, once).collect()) == compare.as_multiset(expected)
    parts = rec.randomSplit([0.3, 0.3, 0.4], seed=3)
    in_steps = f"file://{tmp_path}/steps"
    for part in reversed(parts):
        merge_latest(spark, part, in_steps)
    assert compare.as_multiset(read_current(spark, in_steps).collect()) == compare.as_multiset(expected)


def test_ingest_keeps_one_copy_across_restarts(spark, odd, tmp_path):
    staged, out_dir = tmp_path / "tables", f"file://{tmp_path}/out"
    staged.mkdir()
    add = split_copy(odd, str(staged), "payloads", 3)
    for _ in range(3):
        add()
        final = jobs.stream_ingest_payloads(spark, str(staged), out_dir=out_dir)
    assert not compare.diff(final, bruteforce.decoded_rows(odd))
    ddls = {d["dataset_id"]: d["schema_ddl"] for d in bruteforce.table(odd, "datasets")}
    found = ((p, bruteforce.status(p, ddls[p["dataset_id"]])[0]) for p in bruteforce.table(odd, "payloads"))
    invalid = [(p["payload_id"], p["upload_id"], p["dataset_id"], reason) for p, reason in found if reason != "valid"]
    assert not compare.diff(jobs.ingest_quarantine(spark, out_dir), invalid)


def test_upsert_sink_stores_one_row_per_key(spark, tmp_path):
    from batchferry.streaming import sinks

    folder = f"file://{tmp_path}/sink"
    for batch_id in range(4):
        df = spark.createDataFrame([(batch_id % 2, -batch_id), (10 + batch_id, batch_id), (None, batch_id)], "k long, v long")
        sinks.upsert_batch(df, folder, ["k"], batch_id)
        sinks.upsert_batch(df, folder, ["k"], batch_id)
    stored = [(r.k, r.v) for r in read_current(spark, folder).collect()]
    assert sorted(stored, key=str) == sorted([(0, -2), (1, -3), (None, 3)] + [(10 + b, b) for b in range(4)], key=str)
