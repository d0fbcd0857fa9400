"""User functions over Arrow batches, and Arrow IPC payload columns.

- map_batches / map_batches_with_index: a function from an iterator of
  record batches to an iterator of record batches, called once per partition
  (empty ones too); outputs are bound to the schema by name and cast safely.
- encode_batches / decode_batches: a partition's rows as a table of complete
  IPC stream payloads, and back.
- map_pandas: the same as map_batches with pandas frames, converting with
  nullable dtypes so 64-bit ids and null integers come back exact.
- map_tensors: fixed-size mini-batches of NumPy arrays per partition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from batchferry.functions.batching import rebatch
from batchferry.functions.ipc import StreamError, encode_stream, parse_stream
from batchferry.functions.schema import conform, normalise
from batchferry.session import prepare


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema, timestamp_utc=True)


def _bound(batches, target: pa.Schema):
    for b in batches:
        if isinstance(b, pa.Table):
            for piece in b.to_batches():
                yield conform(normalise(piece), target)
        else:
            yield conform(normalise(b), target)


def map_batches(df: DataFrame, fn, schema: StructType, max_rows: int | None = None, barrier: bool = False) -> DataFrame:
    """Apply fn(iterator of RecordBatch) -> iterator of RecordBatch per partition."""
    prepare(df.sparkSession)

    def run(batches):
        target = _arrow_schema(schema)
        src = rebatch(batches, max_rows) if max_rows is not None else batches
        yield from _bound(fn(src), target)

    return df.mapInArrow(run, schema, barrier=barrier)


def map_batches_with_index(df: DataFrame, fn, schema: StructType, max_rows: int | None = None, barrier: bool = False) -> DataFrame:
    """As map_batches, with fn(partition_index, batches).

    The index is the task's partition id in the stage that runs fn, i.e. the
    partition the rows were placed in by the preceding shuffle.  Do not
    follow this with coalesce(), which merges those partitions into fewer
    tasks of the same stage; repartition() instead.
    """
    prepare(df.sparkSession)

    def run(batches):
        from pyspark import TaskContext

        target = _arrow_schema(schema)
        src = rebatch(batches, max_rows) if max_rows is not None else batches
        yield from _bound(fn(TaskContext.get().partitionId(), src), target)

    return df.mapInArrow(run, schema, barrier=barrier)


ENCODED_SCHEMA = StructType(
    [
        StructField("partition_id", IntegerType(), False),
        StructField("batch_index", IntegerType(), False),
        StructField("n_rows", LongType(), False),
        StructField("payload", BinaryType(), False),
    ]
)


def encode_batches(df: DataFrame, max_rows: int = 10000) -> DataFrame:
    """One row per payload: each is a complete IPC stream of one batch of at
    most max_rows rows (exactly max_rows except a partition's last; 0 means
    one batch per partition).  Empty partitions give no payload."""
    prepare(df.sparkSession)
    row_schema = df.schema

    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        schema = _arrow_schema(row_schema)
        out = _arrow_schema(ENCODED_SCHEMA)
        for i, b in enumerate(rebatch((conform(x, schema) for x in batches), max_rows)):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([pid], pa.int32()),
                    pa.array([i], pa.int32()),
                    pa.array([b.num_rows], pa.int64()),
                    pa.array([encode_stream(schema, [b])], pa.binary()),
                ],
                schema=out,
            )

    return df.mapInArrow(run, ENCODED_SCHEMA)


def decode_batches(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Rows of the IPC payloads in `column`, bound to schema by name.

    A null payload gives no rows.  A corrupt payload, or one whose column
    names differ from the schema, fails the job.  int32, unsigned integers,
    dictionaries and other producer types are widened where lossless."""
    prepare(df.sparkSession)
    src = df.select(column)

    def run(batches):
        target = _arrow_schema(schema)
        names = set(target.names)
        for batch in batches:
            for buf in batch.column(0).to_pylist():
                if buf is None:
                    continue
                try:
                    stream_schema, rbs = parse_stream(buf)
                except StreamError as exc:
                    raise ValueError(f"corrupt payload: {exc}") from exc
                if set(stream_schema.names) != names or len(stream_schema.names) != len(names):
                    raise ValueError(f"payload columns {stream_schema.names} differ from {target.names}")
                for rb in rbs:
                    if rb.num_rows:
                        yield conform(normalise(rb), target)

    return src.mapInArrow(run, schema)


def _nullable_dtype(t: pa.DataType):
    if pa.types.is_integer(t):
        return pd.ArrowDtype(t)
    if pa.types.is_boolean(t):
        return pd.BooleanDtype()
    return None


def map_pandas(df: DataFrame, fn, schema: StructType) -> DataFrame:
    """Apply fn(iterator of pandas.DataFrame) -> iterator of pandas.DataFrame.

    Integer columns arrive as nullable Arrow-backed dtypes, so ids above 2^53
    keep every digit and a null integer stays null instead of becoming NaN.
    """
    prepare(df.sparkSession)

    def run(batches):
        target = _arrow_schema(schema)

        def frames():
            for b in batches:
                yield b.to_pandas(types_mapper=_nullable_dtype)

        for frame in fn(frames()):
            table = pa.Table.from_pandas(frame, preserve_index=False)
            for piece in table.to_batches():
                yield conform(normalise(piece), target)

    return df.mapInArrow(run, schema)


def tensor_arrays(batch: pa.RecordBatch, columns: list[str]) -> dict:
    """NumPy views of a batch: scalars as (b,), equal-length lists as (b, d).

    Nulls, ragged lists and non-numeric columns raise."""
    out = {}
    for name in columns:
        col = batch.column(batch.schema.get_field_index(name))
        if col.null_count:
            raise ValueError(f"column {name!r} has nulls")
        if pa.types.is_list(col.type) or pa.types.is_large_list(col.type) or pa.types.is_fixed_size_list(col.type):
            lengths = pc.list_value_length(col).to_numpy(zero_copy_only=False)
            if len(lengths) and (lengths.min() != lengths.max()):
                raise ValueError(f"column {name!r} holds lists of different lengths")
            values = col.flatten()
            if values.null_count:
                raise ValueError(f"column {name!r} has null elements")
            width = int(lengths[0]) if len(lengths) else 0
            out[name] = values.to_numpy(zero_copy_only=False).reshape(len(col), width)
        elif pa.types.is_integer(col.type) or pa.types.is_floating(col.type) or pa.types.is_boolean(col.type):
            out[name] = col.to_numpy(zero_copy_only=False)
        else:
            raise TypeError(f"column {name!r} of type {col.type} is not numeric")
    return out


def map_tensors(df: DataFrame, fn, schema: StructType, columns: list[str], batch_size: int = 1) -> DataFrame:
    """Feed fn an iterator of {column: ndarray} mini-batches of batch_size rows
    (the last may be short) per partition; fn yields dicts of arrays that
    form the output rows."""
    prepare(df.sparkSession)

    def run(batches):
        target = _arrow_schema(schema)

        def tensors():
            for b in rebatch(batches, batch_size):
                yield tensor_arrays(b, columns)

        for item in fn(tensors()):
            arrays = [pa.array(np.asarray(item[f.name]), type=f.type) for f in target]
            yield pa.RecordBatch.from_arrays(arrays, schema=target)

    return df.mapInArrow(run, schema)
