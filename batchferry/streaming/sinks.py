"""Streams of the service's tables, and where their results go.

Rows that only arrive are appended with Spark's own file sink.  Results that
change (aggregates in update mode) are merged into a table with one row per key
(see `batchferry.operators.upserts`); a micro-batch that is run again after a
stop merges to the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchferry.operators.upserts import merge_latest

#: A micro-batch takes files of about so much together; what is left follows in the next ones.
BATCH_BYTES = 64 << 30


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table of the service read as a stream of its files: a folder
    <name>.parquet/ of part files (new files are new input), or a single
    <name>.parquet file."""
    from batchferry.plans.tables import load

    from batchferry.sources.store import open_location

    schema = load(spark, data_dir, name).schema
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    fs, local = open_location(path)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if fs.get_file_info(local).type.name == "Directory":
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def run_until_done(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Process everything available now, then stop; resumes from checkpoint."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def append(stream: DataFrame, folder: str, checkpoint: str, partition_by: Sequence[str] = ()) -> None:
    """Append everything available now to the Parquet table at folder, then stop.
    Spark's file sink lists each micro-batch's files once, also after a restart."""
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", folder)
        .partitionBy(*partition_by)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_batch(df: DataFrame, folder: str, keys: list[str], batch_id: int) -> None:
    """Merge one micro-batch of states into the table at folder, which keeps
    one row per key, that of the highest batch id.  A replayed batch merges to
    the same table."""
    values = [c for c in df.columns if c not in keys]
    # Merging reads the rows more than once, and state must be computed once.
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
    try:
        merge_latest(df.sparkSession, rows, folder, keys=keys, order=["batch_id", *values])
    finally:
        rows.unpersist()
