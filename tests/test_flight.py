"""The Flight transport against a fake client that opens no port.  This
shows the client logic only, not compatibility with a real service."""

import json
import os

import pyarrow as pa
import pytest

from batchferry.operators.datasets import exchange, get, manifest, merge_streams, put
from batchferry.sources.flight import FlightTransport

HERE = os.path.dirname(os.path.abspath(__file__))
ORIGIN = "grpc://origin.test:8815"


@pytest.fixture()
def service(spark, tmp_path):
    spark.sparkContext.addPyFile(os.path.join(HERE, "fake_flight.py"))
    root = str(tmp_path / "service")
    os.makedirs(root)
    return {"client_factory": "fake_flight:connect", "client_options": json.dumps({"root": root})}, root


def write_file(root, name, table, locations=None):
    folder = os.path.join(root, name)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{len(os.listdir(folder)):03d}.arrows")
    with pa.OSFile(path, "wb") as f, pa.ipc.new_stream(f, table.schema) as w:
        w.write_table(table)
    if locations is not None:
        sidecar = os.path.join(folder, "_locations.json")
        known = json.load(open(sidecar)) if os.path.exists(sidecar) else {}
        known[os.path.basename(path)] = locations
        json.dump(known, open(sidecar, "w"))


def ids(df):
    return sorted(r.id for r in df.collect())


def test_put_then_get(spark, service):
    opts, _ = service
    put(spark.range(0, 100, 1, 4), ORIGIN, "demo", **opts)
    assert ids(get(spark, ORIGIN, "demo", **opts)) == list(range(100))


def test_no_endpoints_is_an_error(spark, service):
    opts, root = service
    os.makedirs(os.path.join(root, "empty"))
    with pytest.raises(Exception):
        get(spark, ORIGIN, "empty", **opts).collect()


def test_locations_origin_other_and_failover(spark, service):
    opts, root = service
    write_file(root, "placed", pa.table({"id": [1, 2]}))
    write_file(root, "placed", pa.table({"id": [3]}), ["grpc://other.test:1"])
    write_file(root, "placed", pa.table({"id": [4, 5]}), ["grpc://down.test:1", "grpc://other.test:1"])
    assert ids(get(spark, ORIGIN, "placed", **opts)) == [1, 2, 3, 4, 5]


def test_all_locations_down_fails(spark, service):
    opts, root = service
    write_file(root, "gone", pa.table({"id": [1]}), ["grpc://down.test:1"])
    with pytest.raises(Exception):
        get(spark, ORIGIN, "gone", **opts).collect()


def test_rejected_upload_fails_the_job(spark, service):
    opts, _ = service
    with pytest.raises(Exception):
        put(spark.range(10), ORIGIN, "reject-me", **opts)


def test_descriptor_is_one_path_element():
    assert FlightTransport(ORIGIN).descriptor("a/b").path == [b"a/b"]


def test_exchange_reads_each_result_row_once(spark, service):
    opts, root = service
    for part in ([10, 11], [12], [13, 14, 15]):
        write_file(root, "results", pa.table({"id": part}))
    back = exchange(spark.range(0, 8, 1, 4), ORIGIN, "inputs", "results", **opts)
    assert ids(back) == [10, 11, 12, 13, 14, 15]
    assert ids(get(spark, ORIGIN, "inputs", **opts)) == list(range(8))


def test_streams_with_different_types_fail(spark, service):
    opts, root = service
    write_file(root, "mixed", pa.table({"id": pa.array([1], pa.int64())}))
    write_file(root, "mixed", pa.table({"id": pa.array(["1"])}))
    with pytest.raises(Exception):
        get(spark, ORIGIN, "mixed", **opts).collect()


def test_manifest_lists_tickets_and_locations(spark, service):
    opts, root = service
    write_file(root, "placed", pa.table({"id": [1, 2]}))
    write_file(root, "placed", pa.table({"id": [3]}), ["grpc://down.test:1", "grpc://other.test:1"])
    found = manifest(spark, ORIGIN, "placed", **opts).orderBy("endpoint_index").collect()
    assert [(r.n_rows, r.n_batches, r.schema_ddl, r.path) for r in found] == [(2, 1, "id int64", None), (1, 1, "id int64", None)]
    assert [r.locations for r in found] == [[ORIGIN], ["grpc://down.test:1", "grpc://other.test:1"]]
    assert len({bytes(r.ticket) for r in found}) == 2


def test_merge_of_a_flight_into_stream_files(spark, service, scratch):
    opts, root = service
    for part in ([1, 2], [3], [4, 5, 6]):
        write_file(root, "parts", pa.table({"id": part}))
    merged = merge_streams(spark, ORIGIN, "parts", scratch, "merged", 2, **opts).collect()
    assert [(r.n_endpoints, r.n_rows) for r in merged] == [(2, 3), (1, 3)]
    assert ids(get(spark, scratch, "merged")) == [1, 2, 3, 4, 5, 6]
