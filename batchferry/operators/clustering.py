"""Datasets laid out by time: streams of equal size that each cover a span of
their own, so that readers of a time range open only the streams they need, and
old rows can be deleted without touching the streams that hold none.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchferry.functions.schema import conform, spark_struct
from batchferry.operators.slices import in_slices
from batchferry.session import prepare
from batchferry.sources.arrowstream import micros, read_streams
from batchferry.sources.store import DatasetStore, StreamEntry

STREAM_ROWS = 10_000
LISTING = spark_struct("descriptor string, stream_index int, n_rows bigint, first_time timestamp, last_time timestamp, path string, n_batches bigint, n_bytes bigint")
NUMBER = "_stream_index"


def stream_numbers(df: DataFrame, by: str, time: str, stream_rows: int) -> DataFrame:
    """df with NUMBER: which stream of its dataset (`by`) each row belongs to,
    when every stream takes stream_rows rows in order of time."""
    placed = in_slices(df, [by, time])
    # A few rows for each slice: how many rows of a dataset come before it.
    earlier = Window.partitionBy(by).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(by, "slice").agg(F.count("*").alias("_n"), F.min("place").alias("_first"))
    starts = starts.select(F.col(by).alias("_by"), F.col("slice").alias("_slice"), (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_before"))
    found = placed.join(starts, placed[by].eqNullSafe(F.col("_by")) & (F.col("slice") == F.col("_slice")))
    return found.select(*df.columns, F.floor((F.col("_before") + F.col("place")) / stream_rows).cast("int").alias(NUMBER))


def put_by_time(df: DataFrame, location: str, descriptor_col: str, time_col: str, stream_rows: int = STREAM_ROWS) -> DataFrame:
    """Replace each dataset named in descriptor_col by its rows of df, in
    streams of stream_rows rows that follow each other in time; only a dataset's
    last stream may be shorter.  Rows at the same time may lie on either side of
    a border.

    A dataset's new streams are published together, once all are complete.
    Returns one row for each stream: descriptor, stream_index, n_rows,
    first_time and last_time."""
    from pyspark.sql.pandas.types import to_arrow_schema

    prepare(df.sparkSession)
    data = StructType([f for f in df.schema.fields if f.name != descriptor_col])
    schema, listing = to_arrow_schema(data, timestamp_utc=True), to_arrow_schema(LISTING, timestamp_utc=True)
    write_id = uuid.uuid4().hex
    rows = stream_numbers(df, descriptor_col, time_col, stream_rows)
    rows = rows.repartition(descriptor_col, NUMBER).sortWithinPartitions(descriptor_col, NUMBER, time_col)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, own, stream, times = DatasetStore(location), None, None, []

        def closed() -> pa.RecordBatch:
            entry, known = stream.close(), [t for t in times if t is not None]
            facts = (own[0], own[1], entry.n_rows, min(known, default=None), max(known, default=None), entry.path, entry.n_batches, entry.n_bytes)
            return pa.RecordBatch.from_pylist([dict(zip(listing.names, facts, strict=True))], schema=listing)

        for batch in batches:
            names, numbers = batch.column(descriptor_col), batch.column(NUMBER).to_numpy()
            codes = names.dictionary_encode().indices.to_numpy()
            cuts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(numbers) != 0)) + 1
            for low, high in pairwise([0, *cuts.tolist(), batch.num_rows]):
                if (names[low].as_py(), int(numbers[low])) != own:
                    if stream:
                        yield closed()
                    own, times = (names[low].as_py(), int(numbers[low])), []
                    stream = store.open_stream(store.new_stream_path(own[0], write_id, own[1], 0), schema, stream_rows)
                part = batch.slice(low, high - low)
                stream.push(conform(part, schema))
                times += pc.min_max(part.column(time_col)).as_py().values()
        if stream:
            yield closed()

    found = defaultdict(list)
    written = rows.mapInArrow(write, LISTING).select("*", F.unix_micros("first_time").alias("low"), F.unix_micros("last_time").alias("high")).collect()
    for r in written:
        ranges = {} if r.low is None else {time_col: [r.low, r.high]}
        found[r.descriptor].append(StreamEntry(r.path, r.stream_index, r.n_rows, r.n_batches, r.n_bytes, ranges))
    store = DatasetStore(location)
    for name, streams in found.items():
        store.publish(name, write_id, "overwrite", schema, streams)
    return df.sparkSession.createDataFrame([r[:5] for r in written], StructType(LISTING.fields[:5]))


def delete_before(spark: SparkSession, location: str, limits: dict[str, dt.datetime], time_col: str) -> DataFrame:
    """Delete from each dataset in limits the rows whose time_col is earlier
    than its limit.  Returns descriptor and n_deleted of each.

    Streams that are known to hold no such row keep their files, those that hold
    nothing else are dropped unread, and only the others are rewritten.  Readers
    see a dataset before or after its deletion.  Rows without a time stay.  Fails
    if a dataset is written to meanwhile."""
    store, write_id = DatasetStore(location), uuid.uuid4().hex
    stay, jobs, before, last = defaultdict(list), [], {}, {}
    for name, limit in limits.items():
        last[name] = store.last_write(name)
        streams, cut = store.endpoints(name), micros(limit)
        before[name] = sum(s.n_rows for s in streams)
        for s in streams:
            low, high = s.ranges.get(time_col, (None, None))
            if s.n_rows == 0 or (low is not None and low >= cut):
                stay[name].append(s)
            elif low is None or high >= cut:
                jobs.append((name, s.path, s.partition_id, s.n_rows, cut))
    for name, streams in rewritten(spark, location, jobs, time_col, write_id).items():
        stay[name] += streams
    lost = {name: before[name] - sum(s.n_rows for s in stay[name]) for name in limits}
    for name in (n for n, count in lost.items() if count):
        schema = store.schema(name)
        if not stay[name]:
            entry = store.write_stream(store.new_stream_path(name, write_id, 0, 0), schema, [])
            stay[name] = [StreamEntry(**{**entry.__dict__, "partition_id": 0})]
        store.publish(name, write_id, "overwrite", schema, stay[name], after=last[name])
    return spark.createDataFrame(sorted(lost.items()), "descriptor string, n_deleted long")


def rewritten(spark: SparkSession, location: str, jobs: list[tuple], time_col: str, write_id: str) -> dict[str, list[StreamEntry]]:
    """New streams with the rows from `cut` on of the given ones (descriptor,
    path, partition_id, n_rows, cut), each written by a task of its own."""
    from pyspark.sql.pandas.types import to_arrow_schema

    if not jobs:
        return {}
    entry_schema = spark_struct("descriptor string, path string, partition_id int, n_rows bigint, n_batches bigint, n_bytes bigint, low bigint, high bigint")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = DatasetStore(location)
        for job in (j for b in batches for j in b.to_pylist()):
            schema, seen = store.schema(job["descriptor"]), []

            def kept(job=job, schema=schema, seen=seen) -> Iterator[pa.RecordBatch]:
                for batch in read_streams(location, [job], schema):
                    times = batch.column(time_col).cast(pa.int64())
                    rest = batch.filter(pc.fill_null(pc.greater_equal(times, job["cut"]), True))
                    seen.extend(v for v in pc.min_max(rest.column(time_col).cast(pa.int64())).as_py().values() if v is not None)
                    yield rest

            entry = store.write_stream(store.new_stream_path(job["descriptor"], write_id, job["partition_id"], 0), schema, kept())
            facts = {**entry.__dict__, "descriptor": job["descriptor"], "partition_id": job["partition_id"], "low": min(seen, default=None), "high": max(seen, default=None)}
            yield pa.RecordBatch.from_pylist([facts], schema=to_arrow_schema(entry_schema))

    tasks = spark.createDataFrame([(*j, i) for i, j in enumerate(jobs)], "descriptor string, path string, partition_id int, n_rows long, cut long, task int")
    found = defaultdict(list)
    for r in tasks.repartitionById(len(jobs), "task").mapInArrow(rewrite, entry_schema).collect():
        if r.n_rows:
            found[r.descriptor].append(StreamEntry(r.path, r.partition_id, r.n_rows, r.n_batches, r.n_bytes, {} if r.low is None else {time_col: [r.low, r.high]}))
    return found
