"""Batch-level jobs on records and samples: encoding rows as IPC payloads and
back, user functions over Arrow batches, pandas frames and tensors, and
re-cutting partitions into fixed-size batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from batchferry.functions.schema import spark_struct
from batchferry.operators import batches as ops
from batchferry.plans.tables import load
from batchferry.session import work_dir

SHARDS = 4


def sharded(df: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """Place each row in partition pmod(key, shards)."""
    return df.repartitionById(shards, F.pmod(F.col(key), F.lit(shards)).cast("int"))


def encode_batches(spark: SparkSession, data_dir: str, max_rows: int = 10000) -> DataFrame:
    """rec_id, label and data of all records, sharded four ways by rec_id and
    encoded as IPC payloads of at most max_rows rows."""
    rows = load(spark, data_dir, "records").select("rec_id", "label", "data")
    return ops.encode_batches(sharded(rows, "rec_id"), max_rows)


def decode_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode records' (rec_id, label, data), then decode the payloads."""
    encoded = ops.encode_batches(load(spark, data_dir, "records").select("rec_id", "label", "data"), 1000)
    schema = spark_struct("rec_id bigint, label bigint, data double")
    return ops.decode_batches(encoded, "payload", schema)


BODY_LENGTH = StructType([StructField("rec_id", LongType()), StructField("n_chars", LongType())])


def _body_lengths(batches):
    for b in batches:
        # Columns are yielded in the opposite order on purpose: output is bound by name.
        yield pa.RecordBatch.from_arrays(
            [pc.utf8_length(b.column("body")).cast(pa.int64()), b.column("rec_id")], names=["n_chars", "rec_id"]
        )


def map_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code points in each record's body, computed by a function over Arrow batches."""
    return ops.map_batches(load(spark, data_dir, "records").select("rec_id", "body"), _body_lengths, BODY_LENGTH)


PARTITION_TAG = StructType([StructField("rec_id", LongType()), StructField("partition_index", IntegerType())])


def _tag_partition(index, batches):
    for b in batches:
        yield pa.RecordBatch.from_arrays(
            [b.column("rec_id"), pa.array(np.full(b.num_rows, index, dtype=np.int32))], names=["rec_id", "partition_index"]
        )


def map_batches_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each record with the index of the partition it was placed in."""
    rows = sharded(load(spark, data_dir, "records").select("rec_id"), "rec_id")
    return ops.map_batches_with_index(rows, _tag_partition, PARTITION_TAG)


DATA_MILLI = StructType(
    [StructField("rec_id", LongType()), StructField("label", LongType()), StructField("data_milli", LongType())]
)


def _data_milli(frames):
    for frame in frames:
        scaled = frame["data"].astype("float64") * 1000.0
        whole = np.trunc(scaled)
        # scaled - whole is exact in floating point, unlike |scaled| + 0.5.
        rounded = whole + np.sign(scaled) * (np.abs(scaled - whole) >= 0.5)
        milli = rounded.astype("Int64")
        milli[scaled.isna()] = None
        yield frame[["rec_id", "label"]].assign(data_milli=milli)


def map_data_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """data in thousandths (halves away from zero) computed in pandas, with
    rec_id and label kept exact through the frame conversion."""
    rows = load(spark, data_dir, "records").select("rec_id", "label", "data")
    return ops.map_pandas(rows, _data_milli, DATA_MILLI)


BATCH_COUNTS = StructType(
    [StructField("part_no", IntegerType()), StructField("batch_index", IntegerType()), StructField("n_rows", LongType())]
)


def _count_batches(max_rows):
    def run(batches):
        from batchferry.functions.batching import rebatch

        for i, b in enumerate(rebatch(batches, max_rows)):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([b.column("part_no")[0].as_py()], pa.int32()),
                    pa.array([i], pa.int32()),
                    pa.array([b.num_rows], pa.int64()),
                ],
                names=["part_no", "batch_index", "n_rows"],
            )

    return run


def rebatch_fixed_size(spark: SparkSession, data_dir: str, max_rows: int = 12000) -> DataFrame:
    """Records placed one partition per part_no, each partition cut into
    batches of exactly max_rows rows (the last shorter), streamed so a large
    partition is never held whole."""
    rows = load(spark, data_dir, "records").select("part_no")
    top = rows.agg(F.max("part_no")).first()[0]
    placed = rows.repartitionById((top or 0) + 1, F.col("part_no"))
    return placed.mapInArrow(_count_batches(max_rows), BATCH_COUNTS)


FEATURE_WIDTH = 64
FEED_OUT = StructType(
    [
        StructField("shard", IntegerType()),
        StructField("batch_index", IntegerType()),
        StructField("n_rows", IntegerType()),
        StructField("width", IntegerType()),
        StructField("first_sample_id", LongType()),
        StructField("n_labelled", IntegerType()),
    ]
)


def feature_problem(col: str = "features", width: int = FEATURE_WIDTH):
    """Why a feature vector cannot be fed as a width-wide float tensor, the
    first that applies, or null when it can."""
    f = F.col(col)
    return (
        F.when(f.isNull(), "null_vector")
        .when(F.size(f) != width, "wrong_length")
        .when(F.exists(f, lambda x: x.isNull()), "null_element")
        .when(F.exists(f, lambda x: F.isnan(x)), "nan_value")
    )


def _feed_samples(tensors):
    from pyspark import TaskContext

    shard = TaskContext.get().partitionId()
    for i, t in enumerate(tensors):
        features = t["features"].astype(np.float32)
        n = features.shape[0]
        yield {
            "shard": [shard],
            "batch_index": [i],
            "n_rows": [n],
            "width": [features.shape[1]],
            "first_sample_id": [int(t["sample_id"][0])],
            "n_labelled": [int((t["label"] >= 0).sum())],
        }


def tensor_feed_batches(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    """Valid samples fed per shard (one shard per task), ordered by sample_id,
    as mini-batches of float32 (n, 64) tensors with their labels (n,), -1 where
    a sample has none; invalid vectors go to a side
    table with their reason."""
    samples = load(spark, data_dir, "samples").withColumn("_problem", feature_problem())
    samples.where(F.col("_problem").isNotNull()).select("sample_id", F.col("_problem").alias("reason")).write.parquet(
        work_dir(spark, "rejected_samples")
    )
    valid = samples.where(F.col("_problem").isNull()).select(
        "shard", "sample_id", "features", F.coalesce("label", F.lit(-1)).alias("label")
    )
    shards = (valid.agg(F.max("shard")).first()[0] or 0) + 1
    placed = valid.repartitionById(shards, F.col("shard")).sortWithinPartitions("sample_id")
    return ops.map_tensors(placed, _feed_samples, FEED_OUT, ["sample_id", "features", "label"], batch_size)


RECORD_FEED_OUT = StructType(
    [
        StructField("shard", IntegerType()),
        StructField("batch_index", IntegerType()),
        StructField("n_rows", IntegerType()),
        StructField("first_rec_id", LongType()),
        StructField("n_label_one", IntegerType()),
    ]
)


def _feed_records(tensors):
    from pyspark import TaskContext

    shard = TaskContext.get().partitionId()
    for i, t in enumerate(tensors):
        label = t["label"].astype(np.int64)
        data = t["data"].astype(np.float64)
        yield {
            "shard": [shard],
            "batch_index": [i],
            "n_rows": [data.shape[0]],
            "first_rec_id": [int(t["rec_id"][0])],
            "n_label_one": [int((label == 1).sum())],
        }


def records_tensor_feed(spark: SparkSession, data_dir: str, batch_size: int = 1024) -> DataFrame:
    """The demo's tensor consumer on records: (label, data) per shard
    pmod(rec_id, 4), ordered, in batches of 1024; rows with null or NaN data
    are written to a side table."""
    rows = load(spark, data_dir, "records").select(
        "rec_id", "ingest_ts", (F.col("rec_id") % 2).alias("label"), "data"
    )
    ok = F.col("data").isNotNull() & ~F.isnan("data")
    rows.where(~ok).write.parquet(work_dir(spark, "rejected_records"))
    placed = sharded(rows.where(ok), "rec_id").sortWithinPartitions("rec_id", "ingest_ts", "data", "label")
    return ops.map_tensors(placed, _feed_records, RECORD_FEED_OUT, ["rec_id", "label", "data"], batch_size)
