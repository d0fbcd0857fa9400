"""The `batchferry` Spark data source: named Arrow stream datasets.

Write::

    df.write.format("batchferry").option("location", "file:///shared/store")
      .option("descriptor", "telemetry/raw").mode("append").save()

Each partition becomes one Arrow IPC stream (schema-only when the partition
is empty).  Options: `max_rows` (rows per batch, 0 for one batch per
partition).  The driver publishes the write only after every task's stream is
acknowledged, so a failed job publishes nothing and a retried task is counted
once.

A `grpc://` location writes to and reads from an Arrow Flight service
instead (see batchferry.sources.flight).

Read::

    spark.read.format("batchferry").option("location", ...)
      .option("descriptor", ...).load()

One input partition per endpoint (stream file), or contiguous runs of
endpoints with option `num_partitions`.  Each stream is read once; batches are
normalised to Spark types and checked against the dataset's schema and the
row count recorded at publish time, so truncated streams fail the read.
With option `prune` true, streams whose recorded time range can't pass the
query's filters are not opened; Spark then must have
spark.sql.python.filterPushdown.enabled on, as batchferry.session.prepare() sets it.

Follow::

    spark.readStream.format("batchferry").option("location", ...)
      .option("descriptor", ...).load()

Every write published to the dataset becomes new input once, from its first one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import CalendarIntervalType, StructType, YearMonthIntervalType

from batchferry.functions.batching import rebatch
from batchferry.functions.schema import conform, normalise, spark_compatible_schema
from batchferry.sources.flight import FlightTransport, is_flight
from batchferry.sources.store import DatasetStore, StreamEntry

FORMAT = "batchferry"
DEFAULT_MAX_ROWS = 10000


def unsupported_fields(schema: StructType) -> list[str]:
    """Columns whose types have no Arrow stream form (year-month and calendar intervals)."""
    bad = []

    def visit(dt, path):
        if isinstance(dt, (YearMonthIntervalType, CalendarIntervalType)):
            bad.append(path)
        elif isinstance(dt, StructType):
            for f in dt.fields:
                visit(f.dataType, f"{path}.{f.name}")
        elif hasattr(dt, "elementType"):
            visit(dt.elementType, f"{path}[]")
        elif hasattr(dt, "keyType"):
            visit(dt.keyType, f"{path}{{key}}")
            visit(dt.valueType, f"{path}{{value}}")

    for f in schema.fields:
        visit(f.dataType, f.name)
    return bad


@dataclass
class StreamCommit(WriterCommitMessage):
    entry: StreamEntry


@dataclass
class EndpointRun(InputPartition):
    """Contiguous endpoints read by one task."""

    streams: list


class ArrowStreamSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT

    def _required(self, key):
        value = self.options.get(key)
        if value is None:
            raise ValueError(f"option {key!r} is required")
        return value

    def _flight(self):
        return FlightTransport(
            self._required("location"), self.options.get("client_factory"), self.options.get("client_options")
        )

    def schema(self):
        location = self._required("location")
        if is_flight(location):
            stored, _ = self._flight().endpoints(self._required("descriptor"))
        else:
            stored = DatasetStore(location).schema(self._required("descriptor"))
        return from_arrow_schema(spark_compatible_schema(stored), prefer_timestamp_ntz=True)

    def reader(self, schema):
        if is_flight(self._required("location")):
            return FlightStreamReader(self._flight(), self._required("descriptor"), schema)
        kind = PruningReader if self.options.get("prune") == "true" else ArrowStreamReader
        return kind(self._required("location"), self._required("descriptor"), schema, self.options)

    def streamReader(self, schema):
        if is_flight(self._required("location")):
            raise ValueError("a Flight service can't be followed; it keeps no log of its writes")
        return DatasetFollower(self._required("location"), self._required("descriptor"), schema)

    def writer(self, schema, overwrite):
        bad = unsupported_fields(schema)
        if bad:
            raise TypeError(f"column types not supported in Arrow streams: {', '.join(bad)}")
        if is_flight(self._required("location")):
            if overwrite:
                raise ValueError("a Flight service cannot replace a dataset; overwrite is for file locations")
            return FlightStreamWriter(self._flight(), self._required("descriptor"), schema, self.options)
        return ArrowStreamWriter(self._required("location"), self._required("descriptor"), schema, overwrite, self.options)


def read_streams(location: str, streams: list[dict], target: pa.Schema) -> Iterator[pa.RecordBatch]:
    """All batches of published streams, checked against what was published."""
    store = DatasetStore(location)
    for stream in streams:
        seen = 0
        with store.fs.open_input_stream(stream["path"]) as f:
            reader = pa.ipc.open_stream(f)
            if set(reader.schema.names) != set(target.names):
                raise ValueError(f"stream {stream['path']} has columns {reader.schema.names}, dataset has {target.names}")
            for batch in reader:
                seen += batch.num_rows
                yield conform(normalise(batch), target)
        if seen != stream["n_rows"]:
            raise ValueError(f"stream {stream['path']} holds {seen} rows but {stream['n_rows']} were published")


class ArrowStreamReader(DataSourceReader):
    def __init__(self, location, descriptor, schema, options):
        self.location = location
        self.descriptor = descriptor
        self.arrow_schema = to_arrow_schema(schema, timestamp_utc=True)
        self.num_partitions = int(options.get("num_partitions", "0") or 0)

    def streams(self) -> list[StreamEntry]:
        return DatasetStore(self.location).endpoints(self.descriptor)

    def partitions(self):
        streams = self.streams()
        k = self.num_partitions or len(streams)
        k = max(1, min(k, len(streams)))
        base, extra = divmod(len(streams), k)
        runs, start = [], 0
        for i in range(k):
            size = base + (1 if i < extra else 0)
            runs.append(EndpointRun([s.__dict__ for s in streams[start : start + size]]))
            start += size
        return runs

    def read(self, partition):
        return read_streams(self.location, partition.streams, self.arrow_schema)


def micros(time: dt.datetime) -> int:
    """Microseconds since 1970; a time without a zone counts as UTC."""
    since = time.replace(tzinfo=time.tzinfo or dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return since // dt.timedelta(microseconds=1)


class PruningReader(ArrowStreamReader):
    """Leaves out streams whose recorded time ranges the filters exclude.  Spark
    still applies all filters to the rows."""

    def __init__(self, *args):
        super().__init__(*args)
        self.least: dict[str, int] = {}
        self.most: dict[str, int] = {}

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, GreaterThan, GreaterThanOrEqual, LessThan, LessThanOrEqual)) and isinstance(f.value, dt.datetime):
                name, value = f.attribute[0], micros(f.value)
                if not isinstance(f, (LessThan, LessThanOrEqual)):
                    low = value + isinstance(f, GreaterThan)
                    self.least[name] = max(low, self.least.get(name, low))
                if not isinstance(f, (GreaterThan, GreaterThanOrEqual)):
                    high = value - isinstance(f, LessThan)
                    self.most[name] = min(high, self.most.get(name, high))
            yield f

    def streams(self):
        def overlaps(s: StreamEntry) -> bool:
            return all(low <= self.most.get(c, low) and high >= self.least.get(c, high) for c, (low, high) in s.ranges.items())

        return [s for s in super().streams() if overlaps(s)]


class DatasetFollower(DataSourceStreamReader):
    """A dataset's log as a stream; an offset is the last write that was read."""

    def __init__(self, location, descriptor, schema):
        self.location = location
        self.descriptor = descriptor
        self.arrow_schema = to_arrow_schema(schema, timestamp_utc=True)

    def initialOffset(self):
        return {"write": ""}

    def latestOffset(self):
        return {"write": DatasetStore(self.location).last_write(self.descriptor)}

    def partitions(self, start, end):
        streams = DatasetStore(self.location).streams_between(self.descriptor, start["write"], end["write"])
        return [EndpointRun([s.__dict__]) for s in streams if s.n_rows]

    def read(self, partition):
        return read_streams(self.location, partition.streams, self.arrow_schema)


class ArrowStreamWriter(DataSourceArrowWriter):
    def __init__(self, location, descriptor, schema, overwrite, options):
        import uuid

        self.location = location
        self.descriptor = descriptor
        self.mode = "overwrite" if overwrite else "append"
        self.arrow_schema = to_arrow_schema(schema, timestamp_utc=True)
        self.max_rows = int(options.get("max_rows", DEFAULT_MAX_ROWS))
        self.write_id = uuid.uuid4().hex

    def write(self, iterator):
        ctx = TaskContext.get()
        pid = ctx.partitionId()
        attempt = ctx.attemptNumber()
        store = DatasetStore(self.location)
        path = store.new_stream_path(self.descriptor, self.write_id, pid, attempt)
        batches = (conform(b, self.arrow_schema) for b in iterator)
        entry = store.write_stream(path, self.arrow_schema, rebatch(batches, self.max_rows))
        entry.partition_id = pid
        return StreamCommit(entry)

    def commit(self, messages):
        store = DatasetStore(self.location)
        streams = [m.entry for m in messages if m is not None]
        if not streams:
            path = store.new_stream_path(self.descriptor, self.write_id, 0, 0)
            entry = store.write_stream(path, self.arrow_schema, [])
            entry.partition_id = 0
            streams = [entry]
        store.publish(self.descriptor, self.write_id, self.mode, self.arrow_schema, streams)
        store.discard_unlisted(self.descriptor, self.write_id, {s.path for s in streams})

    def abort(self, messages):
        DatasetStore(self.location).discard_write(self.descriptor, self.write_id)


@dataclass
class FlightEndpoint(InputPartition):
    ticket: bytes
    locations: list


@dataclass
class FlightCommit(WriterCommitMessage):
    partition_id: int
    n_rows: int
    n_batches: int


class FlightStreamReader(DataSourceReader):
    """One task per Flight endpoint; see batchferry.sources.flight."""

    def __init__(self, transport, descriptor, schema):
        self.transport = transport
        self.descriptor = descriptor
        self.arrow_schema = to_arrow_schema(schema, timestamp_utc=True)

    def partitions(self):
        _, endpoints = self.transport.endpoints(self.descriptor)
        return [FlightEndpoint(ticket, uris) for ticket, uris in endpoints]

    def read(self, partition):
        target = self.arrow_schema
        for batch in self.transport.read_endpoint(partition.ticket, partition.locations):
            batch = normalise(batch)
            if set(batch.schema.names) != set(target.names):
                raise ValueError(f"endpoint stream has columns {batch.schema.names}, dataset has {target.names}")
            for f in target:
                if not batch.schema.field(f.name).type.equals(f.type):
                    raise ValueError(f"endpoint stream has {f.name} {batch.schema.field(f.name).type}, dataset has {f.type}")
            yield conform(batch, target)


class FlightStreamWriter(DataSourceArrowWriter):
    """One DoPut stream per partition; a rejected upload fails the job."""

    def __init__(self, transport, descriptor, schema, options):
        self.transport = transport
        self.descriptor = descriptor
        self.arrow_schema = to_arrow_schema(schema, timestamp_utc=True)
        self.max_rows = int(options.get("max_rows", DEFAULT_MAX_ROWS))

    def write(self, iterator):
        batches = (conform(b, self.arrow_schema) for b in iterator)
        n_rows, n_batches = self.transport.put_stream(self.descriptor, self.arrow_schema, rebatch(batches, self.max_rows))
        return FlightCommit(TaskContext.get().partitionId(), n_rows, n_batches)

    def commit(self, messages):
        return None

    def abort(self, messages):
        return None
