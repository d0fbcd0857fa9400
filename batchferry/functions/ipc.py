"""Arrow IPC stream helpers that run inside tasks: encoding batches into a
complete stream, parsing a payload into its schema and batches, and naming
column types for reports."""

from __future__ import annotations

import io

import pyarrow as pa

# End-of-stream marker of the Arrow IPC stream format: continuation token
# 0xFFFFFFFF followed by a zero metadata length.  Streams from writers older
# than Arrow 0.15 end with the four zero bytes alone.
END_OF_STREAM = b"\xff\xff\xff\xff\x00\x00\x00\x00"
LEGACY_END_OF_STREAM = b"\x00\x00\x00\x00"


class StreamError(ValueError):
    """A payload is not a complete Arrow IPC stream."""


def encode_stream(schema: pa.Schema, batches) -> bytes:
    """One complete IPC stream: the schema, the batches, the end marker."""
    sink = io.BytesIO()
    with pa.ipc.new_stream(sink, schema) as writer:
        for batch in batches:
            writer.write_batch(batch)
    return sink.getvalue()


def has_end_marker(buf: bytes) -> bool:
    """True when the bytes after the last complete message are exactly an
    end-of-stream marker.  The framing is walked message by message, since a
    stream cut off inside a batch can end in bytes that look like a marker."""
    source = pa.BufferReader(pa.py_buffer(buf))
    messages = pa.ipc.MessageReader.open_stream(source)
    end_of_last = 0
    while True:
        try:
            messages.read_next_message()
        except StopIteration:
            break
        except (pa.ArrowException, OSError, ValueError):
            return False
        end_of_last = source.tell()
    tail = bytes(buf[end_of_last:])
    return tail in (END_OF_STREAM, LEGACY_END_OF_STREAM)


def parse_stream(buf) -> tuple[pa.Schema, list[pa.RecordBatch]]:
    """Read a whole IPC stream; raise StreamError unless it is complete.

    A stream cut off mid-batch fails in the reader; a stream cut off between
    batches reads without error, so the end marker is required as well.
    """
    if buf is None:
        raise StreamError("null payload")
    if isinstance(buf, memoryview):
        buf = buf.tobytes()
    if not has_end_marker(buf):
        raise StreamError("stream has no end-of-stream marker")
    try:
        reader = pa.ipc.open_stream(pa.py_buffer(buf))
        batches = list(reader)
    except (pa.ArrowException, OSError, ValueError) as exc:
        raise StreamError(str(exc)) from exc
    return reader.schema, batches


def type_class(t: pa.DataType) -> str:
    """Coarse type name used in schema reports."""
    if pa.types.is_int32(t):
        return "int32"
    if pa.types.is_int64(t):
        return "int64"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_dictionary(t):
        return "dictionary"
    if pa.types.is_timestamp(t):
        return "timestamp"
    return "other"
