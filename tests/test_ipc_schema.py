"""Arrow stream parsing, schema checks and normalisation of producer types."""

import datetime as dt

import pyarrow as pa
import pytest

from batchferry.functions.ipc import StreamError, encode_stream, parse_stream, type_class
from batchferry.functions.schema import declared_schema, matches_declared, normalise, split_ddl

DDL = "rec_id BIGINT, label BIGINT, data DOUBLE, ts TIMESTAMP"


def batch(**cols):
    return pa.RecordBatch.from_pydict(cols)


def test_complete_stream_round_trips():
    b = batch(rec_id=[1, 2], label=[0, None], data=[0.5, float("nan")])
    schema, batches = parse_stream(encode_stream(b.schema, [b]))
    assert schema.equals(b.schema)
    assert batches[0].to_pylist()[1]["label"] is None


def test_schema_only_stream_has_no_batches():
    schema, batches = parse_stream(encode_stream(pa.schema([("x", pa.int64())]), []))
    assert schema.names == ["x"] and batches == []


@pytest.mark.parametrize("cut", [7, 40, -9])
def test_cut_streams_are_errors(cut):
    b = batch(x=list(range(100)))
    buf = encode_stream(b.schema, [b])
    with pytest.raises(StreamError):
        parse_stream(buf[:cut])


def test_stream_cut_between_batches_is_an_error():
    b = batch(x=[1, 2, 3])
    whole = encode_stream(b.schema, [b, b])
    without_end = whole[:-8]
    with pytest.raises(StreamError):
        parse_stream(without_end)


def test_null_and_garbage_payloads():
    with pytest.raises(StreamError):
        parse_stream(None)
    with pytest.raises(StreamError):
        # Made-up bytes that are not an Arrow stream, for the test.
        parse_stream(b"PAR1 not arrow at all \xff\xff\xff\xff\x00\x00\x00\x00")


def test_declared_schema_and_matching():
    declared = declared_schema(DDL)
    assert split_ddl("a BIGINT, b array<int>") == [("a", "BIGINT"), ("b", "ARRAY<INT>")]
    ts = pa.timestamp("us", tz="UTC")
    same = pa.schema([("ts", ts), ("data", pa.float64()), ("label", pa.int32()), ("rec_id", pa.int64())])
    assert matches_declared(same, declared)
    extra = pa.schema(list(same) + [pa.field("note", pa.dictionary(pa.int8(), pa.string()))])
    assert not matches_declared(extra, declared)
    missing = pa.schema([("rec_id", pa.int64()), ("label", pa.int64()), ("data", pa.float64())])
    assert not matches_declared(missing, declared)
    wrong = pa.schema([("rec_id", pa.int64()), ("label", pa.string()), ("data", pa.float64()), ("ts", ts)])
    assert not matches_declared(wrong, declared)


def test_type_classes():
    assert [type_class(t) for t in [pa.int32(), pa.int64(), pa.float64(), pa.string(), pa.dictionary(pa.int8(), pa.string()), pa.timestamp("us"), pa.bool_()]] == [
        "int32", "int64", "double", "string", "dictionary", "timestamp", "other"
    ]


def test_normalise_producer_types():
    b = pa.RecordBatch.from_arrays(
        [
            pa.array(["a", "b", "a"]).dictionary_encode(),
            pa.array(["x", "y", "z"], pa.large_string()),
            pa.array([[1, 2, 3, 4]] * 3, pa.list_(pa.float32(), 4)),
            pa.array([0, 255, 7], pa.uint8()),
            pa.array([0, 2**64 - 1, 5], pa.uint64()),
            pa.array([1.5, -2.0, 0.0], pa.float16()),
            pa.array([0, 86_400_000, 5 * 86_400_000], pa.date64()),
            pa.array([1_000, 2_000, 3_000], pa.timestamp("ns")),
        ],
        names=["d", "ls", "fl", "u8", "u64", "f16", "d64", "ns"],
    )
    out = normalise(b)
    assert [str(t) for t in out.schema.types] == [
        "string", "string", "list<item: float>", "int16", "decimal128(20, 0)", "float", "date32[day]", "timestamp[us]"
    ]
    assert out.column("u64").to_pylist()[1] == 2**64 - 1
    assert out.column("d64").to_pylist()[1] == dt.date(1970, 1, 2)


def test_normalise_refuses_lossy_nanoseconds():
    b = pa.RecordBatch.from_arrays([pa.array([1_001], pa.timestamp("ns"))], names=["ns"])
    with pytest.raises(pa.ArrowInvalid):
        normalise(b)
