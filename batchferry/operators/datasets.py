"""Dataset operations: put, get, concat, exchange, endpoint manifest and
merging a dataset's streams into fewer stream files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from batchferry.functions.schema import spark_struct
from batchferry.session import FILTER_PUSHDOWN, prepare
from batchferry.sources.arrowstream import FORMAT, unsupported_fields
from batchferry.sources.flight import FlightTransport, is_flight
from batchferry.sources.store import DatasetStore, StreamEntry


def put(df: DataFrame, location: str, descriptor: str, mode: str = "append", max_rows: int = 10000, **options) -> None:
    """Write every partition of df as one Arrow stream under descriptor.

    Eager.  Unsupported column types are rejected before any task starts; the
    write is published only when every stream is acknowledged.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    bad = unsupported_fields(df.schema)
    if bad:
        raise TypeError(f"column types not supported in Arrow streams: {', '.join(bad)}")
    prepare(df.sparkSession)
    writer = (
        df.write.format(FORMAT)
        .option("location", location)
        .option("descriptor", descriptor)
        .option("max_rows", str(max_rows))
    )
    for key, value in options.items():
        writer = writer.option(key, str(value))
    writer.mode(mode).save()


def get(
    spark: SparkSession,
    location: str,
    descriptor: str,
    num_partitions: int | None = None,
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Read a dataset: one task per endpoint, or contiguous runs of endpoints
    when num_partitions is given.  Fails if the dataset has no endpoints, or
    when an expected schema is given and the stored one differs in names or
    types (nullability may differ).  Streams whose recorded time range a filter
    on the result excludes are not opened."""
    prepare(spark)
    reader = spark.read.format(FORMAT).option("location", location).option("descriptor", descriptor)
    if not is_flight(location):
        reader = reader.option("prune", spark.conf.get(FILTER_PUSHDOWN))
    if num_partitions:
        reader = reader.option("num_partitions", str(num_partitions))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    df = reader.load()
    if schema is not None:
        stored = [(f.name, f.dataType) for f in df.schema.fields]
        wanted = [(f.name, f.dataType) for f in schema.fields]
        if stored != wanted:
            raise ValueError(f"dataset {descriptor!r} has schema {stored}, expected {wanted}")
    return df


def concat(*dfs: DataFrame) -> DataFrame:
    """Union all, after checking that names and types match exactly, in order.

    Nullability may differ.  Spark would otherwise coerce types silently.
    """
    if not dfs:
        raise ValueError("concat needs at least one input")
    first = [(f.name, f.dataType) for f in dfs[0].schema.fields]
    for other in dfs[1:]:
        these = [(f.name, f.dataType) for f in other.schema.fields]
        if these != first:
            raise ValueError(f"schemas differ: {first} vs {these}")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def exchange(df: DataFrame, location: str, put_descriptor: str, get_descriptor: str, num_partitions: int | None = None, **options) -> DataFrame:
    """Upload df under put_descriptor, then read get_descriptor once.

    Two jobs: every upload is finished and acknowledged before the read is
    planned, so the result is read exactly once and never raced.
    """
    put(df, location, put_descriptor, **options)
    return get(df.sparkSession, location, get_descriptor, num_partitions, **options)


class Endpoints:
    """The streams of the datasets at a location, a file store or a Flight
    service, each as (path, ticket, locations)."""

    def __init__(self, location: str, options: dict[str, str]):
        self.store = self.flight = None
        self.location = location
        if is_flight(location):
            self.flight = FlightTransport(location, options.get("client_factory"), options.get("client_options"))
        else:
            self.store = DatasetStore(location)

    def list(self, descriptor: str) -> tuple[pa.Schema, list[tuple[str | None, bytes | None, list[str]]]]:
        if self.flight:
            schema, found = self.flight.endpoints(descriptor)
            return schema, [(None, ticket, uris or [self.location]) for ticket, uris in found]
        return self.store.schema(descriptor), [(s.path, None, [self.location]) for s in self.store.endpoints(descriptor)]

    def batches(self, path: str | None, ticket: bytes | None, locations: list[str]) -> Iterator[pa.RecordBatch]:
        if self.flight:
            yield from self.flight.read_endpoint(ticket, locations)
            return
        with self.store.fs.open_input_stream(path) as file:
            yield from pa.ipc.open_stream(file)


MANIFEST_SCHEMA = spark_struct(
    "endpoint_index int, path string, ticket binary, locations array<string>, "
    "schema_ddl string, n_batches bigint, n_rows bigint, n_bytes bigint"
)


def manifest(spark: SparkSession, location: str, descriptor: str, **options) -> DataFrame:
    """One row per endpoint of a dataset in a file store (path) or at a Flight
    service (ticket), with the locations that serve it.  Batches, rows and bytes
    are counted by reading each stream in a task of its own, not taken from a log."""
    schema, streams = Endpoints(location, options).list(descriptor)
    ddl = ", ".join(f"{f.name} {f.type}" for f in schema)
    rows = [(i, *stream) for i, stream in enumerate(streams)]
    endpoints = prepare(spark).createDataFrame(rows, "endpoint_index int, path string, ticket binary, locations array<string>")

    def count(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        source = Endpoints(location, options)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                sizes = [(b.num_rows, b.nbytes) for b in source.batches(row["path"], row["ticket"], row["locations"])]
                n_bytes = source.store.fs.get_file_info(row["path"]).size if source.store else sum(s[1] for s in sizes)
                out.append({**row, "schema_ddl": ddl, "n_batches": len(sizes), "n_rows": sum(s[0] for s in sizes), "n_bytes": n_bytes})
            yield pa.RecordBatch.from_pylist(out, schema=to_arrow_schema(MANIFEST_SCHEMA))

    return endpoints.repartitionById(len(rows), "endpoint_index").mapInArrow(count, MANIFEST_SCHEMA)


MERGE_SCHEMA = StructType(
    [
        StructField("stream_index", IntegerType(), False),
        StructField("path", StringType(), False),
        StructField("n_endpoints", IntegerType(), False),
        StructField("n_batches", LongType(), False),
        StructField("n_rows", LongType(), False),
    ]
)


def merge_streams(spark: SparkSession, location: str, descriptor: str, out_location: str, out_descriptor: str, num_streams: int, **options) -> DataFrame:
    """Merge a dataset's endpoints, in a file store or at a Flight service, into
    num_streams stream files under out_descriptor of the file store out_location.

    Each output stream is a contiguous run of endpoints, in order, written by
    one task that copies whole batches without converting them to rows.  The
    output is published only after every stream file is complete.
    """
    if num_streams < 1:
        raise ValueError("num_streams must be >= 1")
    schema, streams = Endpoints(location, options).list(descriptor)
    k = min(num_streams, len(streams))
    base, extra = divmod(len(streams), k)
    starts = [i * base + min(i, extra) for i in range(k + 1)]
    runs = [(i, streams[a:b]) for i, (a, b) in enumerate(pairwise(starts))]
    write_id = uuid.uuid4().hex
    jobs = prepare(spark).createDataFrame(runs, "stream_index int, streams array<struct<path: string, ticket: binary, locations: array<string>>>")

    def copy(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        source, target = Endpoints(location, options), DatasetStore(out_location)
        for batch in batches:
            for job in batch.to_pylist():
                path = target.new_stream_path(out_descriptor, write_id, job["stream_index"], 0)
                chained = (b for s in job["streams"] for b in source.batches(s["path"], s["ticket"], s["locations"]))
                entry = target.write_stream(path, schema, chained)
                done = {"stream_index": job["stream_index"], "path": path, "n_endpoints": len(job["streams"]), "n_batches": entry.n_batches, "n_rows": entry.n_rows}
                yield pa.RecordBatch.from_pylist([done], schema=to_arrow_schema(MERGE_SCHEMA))

    written = jobs.repartitionById(k, "stream_index").mapInArrow(copy, MERGE_SCHEMA).collect()
    store = DatasetStore(out_location)
    entries = [StreamEntry(r["path"], r["stream_index"], r["n_rows"], r["n_batches"], store.fs.get_file_info(r["path"]).size) for r in written]
    store.publish(out_descriptor, write_id, "append", schema, entries)
    return spark.createDataFrame(sorted(written, key=lambda r: r["stream_index"]), MERGE_SCHEMA)


ROUTED_COMMIT = StructType(
    [
        StructField("descriptor", StringType(), False),
        StructField("path", StringType(), False),
        StructField("partition_id", IntegerType(), False),
        StructField("n_rows", LongType(), False),
        StructField("n_batches", LongType(), False),
        StructField("n_bytes", LongType(), False),
    ]
)


def put_routed(
    df: DataFrame,
    location: str,
    descriptor_col: str,
    max_rows: int = 10000,
    mode: str = "append",
    write_id: str | None = None,
    rows_per_stream: int | None = None,
) -> list[str]:
    """Write each row under the descriptor named in descriptor_col, in one job.

    Every task writes one stream per descriptor present in its partition,
    streaming rows into it as they come, so a descriptor holding most of the
    rows is still spread over all tasks.  With rows_per_stream, rows are first
    laid out so that each descriptor gets about ceil(rows / rows_per_stream)
    streams (a deterministic hash of the row picks one), which avoids one
    small file per descriptor per task on large inputs.  The driver collects
    only the per-stream listing and publishes each descriptor's write
    atomically.  Returns the descriptors written.  A given write_id is
    published at most once per descriptor, which makes a replayed write (a
    streaming micro-batch run again after a stop) a no-op.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    from batchferry.functions.schema import conform

    bad = unsupported_fields(df.schema)
    if bad:
        raise TypeError(f"column types not supported in Arrow streams: {', '.join(bad)}")
    prepare(df.sparkSession)
    data_cols = [c for c in df.columns if c != descriptor_col]
    data_schema = StructType([df.schema[c] for c in data_cols])
    arrow_schema = to_arrow_schema(data_schema, timestamp_utc=True)
    write_id = write_id or uuid.uuid4().hex
    token = uuid.uuid4().hex[:10]
    src = df.select(*data_cols, F.col(descriptor_col).alias("_descriptor"))
    if rows_per_stream:
        spread = src.groupBy("_descriptor").agg(
            F.greatest(F.lit(1), F.ceil(F.count("*") / F.lit(rows_per_stream))).cast("long").alias("_spread")
        )
        n_streams = spread.agg(F.sum("_spread")).first()[0] or 1
        salted = src.join(spread, "_descriptor").withColumn("_salt", F.pmod(F.xxhash64(*data_cols), F.col("_spread")))
        src = salted.repartition(int(n_streams), "_descriptor", "_salt").select(*data_cols, "_descriptor")

    def write(batches):
        import pyarrow.compute as pc
        from pyspark import TaskContext

        store = DatasetStore(location)
        ctx = TaskContext.get()
        pid, attempt = ctx.partitionId(), ctx.attemptNumber()
        open_streams: dict = {}
        for batch in batches:
            names = batch.column("_descriptor")
            for name in pc.unique(names).to_pylist():
                if name not in open_streams:
                    path = store.new_stream_path(name, write_id, pid, attempt, token)
                    open_streams[name] = store.open_stream(path, arrow_schema, max_rows)
                open_streams[name].push(conform(batch.filter(pc.equal(names, name)), arrow_schema))
        for name, stream in open_streams.items():
            entry = stream.close()
            yield pa.RecordBatch.from_pydict(
                {
                    "descriptor": [name],
                    "path": [entry.path],
                    "partition_id": [pid],
                    "n_rows": [entry.n_rows],
                    "n_batches": [entry.n_batches],
                    "n_bytes": [entry.n_bytes],
                },
                schema=to_arrow_schema(ROUTED_COMMIT),
            )

    listing = src.mapInArrow(write, ROUTED_COMMIT).collect()
    store = DatasetStore(location)
    by_name: dict = {}
    for r in listing:
        by_name.setdefault(r["descriptor"], []).append(
            StreamEntry(r["path"], r["partition_id"], r["n_rows"], r["n_batches"], r["n_bytes"])
        )
    for name, entries in by_name.items():
        if store.has_write(name, write_id):
            store.discard_unlisted(name, write_id, set(), token)
            continue
        store.publish(name, write_id, mode, arrow_schema, entries)
        store.discard_unlisted(name, write_id, {e.path for e in entries}, token)
    return sorted(by_name)


#: Bytes that one task reads, and what opening a stream counts for.
TASK_BYTES, OPEN_BYTES = 32 << 20, 1 << 20


def get_many(spark: SparkSession, location: str, descriptors: list[str], descriptor_col: str = "descriptor") -> DataFrame:
    """Read several datasets of one schema in one job; each row carries the
    descriptor it was stored under.  A task reads endpoints of about TASK_BYTES together."""
    from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

    from batchferry.functions.schema import conform, normalise, spark_compatible_schema

    prepare(spark)
    store = DatasetStore(location)
    rows, schema, cost = [], None, 0
    for name in descriptors:
        schema = schema or store.schema(name)
        for s in store.endpoints(name):
            rows.append((name, s.path, s.n_rows, cost // TASK_BYTES))
            cost += s.n_bytes + OPEN_BYTES
    if schema is None:
        raise ValueError("get_many needs at least one descriptor")
    data_schema = from_arrow_schema(spark_compatible_schema(schema), prefer_timestamp_ntz=True)
    out_schema = StructType([StructField(descriptor_col, StringType(), False)] + data_schema.fields)
    target = to_arrow_schema(data_schema, timestamp_utc=True)
    endpoints = spark.createDataFrame(rows, "descriptor string, path string, n_rows long, task int")
    endpoints = endpoints.repartitionById(rows[-1][3] + 1 if rows else 1, "task")

    def read(batches):
        src = DatasetStore(location)
        full = to_arrow_schema(out_schema, timestamp_utc=True)
        for batch in batches:
            for name, path, expected in zip(*(batch.column(c).to_pylist() for c in ("descriptor", "path", "n_rows"))):
                seen = 0
                with src.fs.open_input_stream(path) as f:
                    for b in pa.ipc.open_stream(f):
                        b = conform(normalise(b), target)
                        seen += b.num_rows
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(pa.scalar(name), b.num_rows)] + b.columns, schema=full
                        )
                if seen != expected:
                    raise ValueError(f"stream {path} holds {seen} rows but {expected} were published")

    return endpoints.mapInArrow(read, out_schema)
