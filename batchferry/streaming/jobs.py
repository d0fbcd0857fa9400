"""Streaming jobs over the service's tables, read as streams of files.

Each job processes what is available, keeps its progress in a checkpoint
under the session's shared checkpoint folder, and writes each row or state once
(see `batchferry.streaming.sinks`), so stopping and starting
again (with the same `out_dir`) gives the same final tables as one
uninterrupted run.  Each function returns the final table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from batchferry.functions.schema import spark_struct
from batchferry.operators import payloads as payload_ops
from batchferry.operators.datasets import get_many, put, put_routed
from batchferry.operators.upserts import read_current
from batchferry.plans.records import RECORD_COLUMNS, lag_seconds, valued
from batchferry.plans.tables import load
from batchferry.session import work_dir
from batchferry.sources.arrowstream import FORMAT
from batchferry.sources.store import DatasetStore
from batchferry.streaming.sinks import append, run_until_done, stream_table, upsert_batch

HOUR_MICROS = 3_600_000_000


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or work_dir(spark, name)


def _hour(col: str):
    micros = F.unix_micros(F.col(col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def stream_put_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append arriving records to the dataset named by their dataset_id's
    descriptor (verbatim).  Each micro-batch is one routed put whose write id
    is derived from the batch id, so a replayed batch is never appended
    twice.  Returns every stored row."""
    out = _out(spark, "stream_put", out_dir)
    location = f"{out}/store"
    names = load(spark, data_dir, "datasets").select("dataset_id", "descriptor")

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = batch.join(names, "dataset_id", "left").withColumn(
            "_name", F.coalesce(F.col("descriptor"), F.concat(F.lit("dataset-"), F.col("dataset_id").cast("string")))
        )
        put_routed(routed.select(*RECORD_COLUMNS, "_name"), location, "_name", write_id=f"batch-{batch_id:012d}")

    run_until_done(stream_table(spark, data_dir, "records"), f"{out}/_checkpoint", handle)
    stored = DatasetStore(location).descriptors()
    if not stored:
        return spark.createDataFrame([], load(spark, data_dir, "records").schema)
    return get_many(spark, location, stored).select(*RECORD_COLUMNS)


DECODED = spark_struct(
    "dataset_id bigint, upload_id bigint, batch_index int, payload_id bigint, "
    "rec_id bigint, label bigint, data double, ts timestamp"
)
SEEN = spark_struct("payload_id bigint, upload_id bigint, batch_index int, received_at timestamp")


def stream_ingest_payloads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode arriving payloads into rows, quarantine invalid ones with a
    reason, and keep one copy of each batch even when copies arrive in
    different runs: every batch's rows are stored with their payload_id and
    the table shows the rows of the winning copy (earliest received_at, then
    smallest payload_id) among all copies seen."""
    out = _out(spark, "stream_ingest", out_dir)
    ddl = load(spark, data_dir, "datasets").select("dataset_id", "schema_ddl")
    payloads = stream_table(spark, data_dir, "payloads")
    decoded = payload_ops.decode_rows(payloads.join(ddl, "dataset_id", "left"), DECODED.names[:4], on_invalid="report")
    # Copies are listed first: whatever is listed has its rows stored below.
    append(payloads.select(*SEEN.names), f"{out}/seen", f"{out}/_checkpoint/seen")
    append(decoded.withColumn("valid", F.col("reason").isNull()), f"{out}/rows", f"{out}/_checkpoint/rows", ["valid"])
    winners = payload_ops.keep_first_copy(spark.read.schema(SEEN).parquet(f"{out}/seen")).select("payload_id")
    rows = spark.read.schema(StructType([*DECODED.fields, StructField("valid", BooleanType())])).parquet(f"{out}/rows")
    return rows.where("valid").join(winners, "payload_id", "left_semi").select(*DECODED.names)


def ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The invalid payloads that stream_ingest_payloads has met so far, with the reason."""
    stored = "payload_id bigint, upload_id bigint, dataset_id bigint, reason string, valid boolean"
    return spark.read.schema(stored).parquet(f"{out_dir}/rows").where("not valid").drop("valid")


WINDOW_COUNTS = spark_struct(
    "dataset_id bigint, window_start timestamp, n_rows bigint, n_valued bigint, sum_data double"
)


def stream_window_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly event-time counts per dataset.  A row is accepted when it
    arrived no later than two hours after its window closed, judged on the
    row alone; rejected rows are counted per micro-batch in a side table.
    Window state lives in the checkpoint and updated windows are upserted."""
    out = _out(spark, "stream_windows", out_dir)
    rows = stream_table(spark, data_dir, "records").withColumn("window_start", _hour("event_ts"))
    window_end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(HOUR_MICROS))
    accepted = F.col("ingest_ts") <= window_end + F.expr("INTERVAL 2 HOURS")
    flagged = rows.withColumn("_accepted", accepted)
    counts = (
        flagged.groupBy("dataset_id", "window_start")
        .agg(
            F.sum(F.col("_accepted").cast("long")).alias("n_rows"),
            F.sum((F.col("_accepted") & valued()).cast("long")).alias("n_valued"),
            F.sum(F.when(F.col("_accepted") & valued(), F.col("data"))).alias("sum_data"),
            F.sum((~F.col("_accepted")).cast("long")).alias("n_too_late"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, f"{out}/windows", ["dataset_id", "window_start"], batch_id)

    run_until_done(counts, f"{out}/_checkpoint", handle, output_mode="update")
    latest = read_current(spark, f"{out}/windows", StructType(WINDOW_COUNTS.fields + [StructField("n_too_late", LongType())]))
    return latest.where("n_rows > 0").select(*WINDOW_COUNTS.names)


def _record_schema(spark: SparkSession, data_dir: str) -> StructType:
    return load(spark, data_dir, "records").schema


def stream_dedup_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop re-delivered record rows (all nine columns equal, NaN equal to
    NaN) while keeping every genuine version; the set of seen rows is
    streaming state in the checkpoint, so repeats in later runs are dropped."""
    out = _out(spark, "stream_dedup", out_dir)
    rows = stream_table(spark, data_dir, "records").withColumn(
        "_data_key",
        F.when(F.isnan("data"), F.lit("NaN")).when(F.col("data") == 0, F.lit("0")).otherwise(F.col("data").cast("string")),
    )
    # The state holds a digest of the body, not the text.
    rows = rows.withColumn("_body_key", F.sha2("body", 256))
    keys = [c for c in RECORD_COLUMNS if c not in ("data", "body")] + ["_data_key", "_body_key"]
    distinct = rows.dropDuplicates(keys).drop("_data_key", "_body_key")
    append(distinct, f"{out}/rows", f"{out}/_checkpoint")
    return spark.read.schema(_record_schema(spark, data_dir)).parquet(f"{out}/rows")


UPLOAD_STATUS = spark_struct(
    "write_id bigint, partition_id int, dataset_id bigint, n_attempts bigint, "
    "latest_attempt int, latest_status string, committed boolean"
)


def stream_upload_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current state of every written partition from the upload log stream;
    repeated log lines count once and the state table is upserted."""
    out = _out(spark, "stream_uploads", out_dir)
    lines = (
        stream_table(spark, data_dir, "uploads")
        .dropDuplicates(["upload_id"])
        .withColumn("status", F.lower(F.trim("status")))
    )
    state = lines.groupBy("write_id", "partition_id").agg(
        F.min("dataset_id").alias("dataset_id"),
        F.count("*").alias("n_attempts"),
        F.max("attempt").alias("latest_attempt"),
        F.max(F.struct("attempt", "started_at", "upload_id", "status")).alias("_last"),
        F.max((F.col("status") == "committed").cast("int")).alias("_committed"),
    )
    shaped = state.select(
        "write_id",
        "partition_id",
        "dataset_id",
        "n_attempts",
        "latest_attempt",
        F.col("_last.status").alias("latest_status"),
        (F.col("_committed") == 1).alias("committed"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, f"{out}/status", ["write_id", "partition_id"], batch_id)

    run_until_done(shaped, f"{out}/_checkpoint", handle, output_mode="update")
    return read_current(spark, f"{out}/status", UPLOAD_STATUS)


def stream_late_rows_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store records with their lag, those more than an hour late apart from the
    rest (late=true and late=false); returns the late ones, the quarantine."""
    out = _out(spark, "stream_late", out_dir)
    rows = stream_table(spark, data_dir, "records").withColumn("lag_seconds", lag_seconds())
    late = F.coalesce(F.col("lag_seconds") > 3600, F.lit(False))
    append(rows.withColumn("late", late), f"{out}/rows", f"{out}/_checkpoint", ["late"])
    stored = _record_schema(spark, data_dir).add("lag_seconds", DoubleType()).add("late", BooleanType())
    return spark.read.schema(stored).parquet(f"{out}/rows").where("late").drop("late")


DECODE_COUNTS = spark_struct("dataset_id bigint, hour timestamp, n_payloads bigint, n_usable bigint, n_rows bigint")


def stream_decode_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly (by arrival) payloads per dataset: received, usable, and rows
    in usable payloads.  Payloads are parsed where they arrive; only counts
    reach the window state."""
    out = _out(spark, "stream_decode", out_dir)
    ddl = load(spark, data_dir, "datasets").select("dataset_id", "schema_ddl")
    payloads = stream_table(spark, data_dir, "payloads").join(ddl, "dataset_id", "left")
    facts = payload_ops.inspect(payloads, keep=["dataset_id", "received_at"])
    usable = F.col("status") == payload_ops.VALID
    counts = (
        facts.withColumn("hour", _hour("received_at"))
        .groupBy("dataset_id", "hour")
        .agg(
            F.count("*").alias("n_payloads"),
            F.sum(usable.cast("long")).alias("n_usable"),
            F.coalesce(F.sum(F.when(usable, F.col("n_rows"))), F.lit(0)).alias("n_rows"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, f"{out}/counts", ["dataset_id", "hour"], batch_id)

    run_until_done(counts, f"{out}/_checkpoint", handle, output_mode="update")
    return read_current(spark, f"{out}/counts", DECODE_COUNTS)


REGISTRY = spark_struct(
    "upload_id bigint, endpoint_id bigint, dataset_id bigint, locations array<string>, "
    "registered_at timestamp, n_registrations bigint"
)


def stream_endpoint_registry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest registration of each upload's stream, upserted by upload_id."""
    out = _out(spark, "stream_registry", out_dir)
    eps = stream_table(spark, data_dir, "endpoints")
    state = eps.groupBy("upload_id").agg(
        F.max(F.struct("registered_at", "endpoint_id", "dataset_id", "locations")).alias("_l"),
        F.count("*").alias("n_registrations"),
    )
    shaped = state.select(
        "upload_id",
        F.col("_l.endpoint_id").alias("endpoint_id"),
        F.col("_l.dataset_id").alias("dataset_id"),
        F.col("_l.locations").alias("locations"),
        F.col("_l.registered_at").alias("registered_at"),
        "n_registrations",
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, f"{out}/registry", ["upload_id"], batch_id)

    run_until_done(shaped, f"{out}/_checkpoint", handle, output_mode="update")
    return read_current(spark, f"{out}/registry", REGISTRY)


def follow_dataset(spark: SparkSession, location: str, descriptor: str, out_dir: str) -> None:
    """Append what was put into a dataset since the last call to the table
    out_dir/rows, through Spark's own exactly-once file sink."""
    stream = spark.readStream.format(FORMAT).option("location", location).option("descriptor", descriptor).load()
    append(stream, f"{out_dir}/rows", f"{out_dir}/_checkpoint")


def stream_follow_dataset(spark: SparkSession, data_dir: str, n_writes: int = 3) -> DataFrame:
    """Put all records into one dataset in several writes while a reader follows
    it into a table, stopping and going on after each but the first; returns the
    table."""
    location, out = work_dir(spark, "followed"), work_dir(spark, "follower")
    records = load(spark, data_dir, "records")
    part = F.pmod(F.xxhash64("rec_id", "ingest_ts"), F.lit(n_writes))
    for n in range(n_writes):
        put(records.where(part == n), location, "records")
        if n:
            follow_dataset(spark, location, "records", out)
    return spark.read.schema(records.schema).parquet(f"{out}/rows").select(*RECORD_COLUMNS)


DELIVERED = spark_struct("upload_id bigint, batch_index int, dataset_id bigint, received_at timestamp")


def stream_upload_delivery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Match committed uploads with the payloads that arrive for them, whichever
    comes first.  Both streams feed one state per upload and batch, kept in the
    checkpoint; a table of it is brought up to date by every micro-batch."""
    out = _out(spark, "stream_delivery", out_dir)
    committed = F.lower(F.trim("status")) == "committed"
    uploads = stream_table(spark, data_dir, "uploads").where(committed).select("upload_id", "dataset_id")
    payloads = stream_table(spark, data_dir, "payloads").select("upload_id", "batch_index", "received_at")
    state = (
        uploads.unionByName(payloads, allowMissingColumns=True)
        .groupBy("upload_id", "batch_index")
        .agg(F.max("dataset_id").alias("dataset_id"), F.min("received_at").alias("received_at"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, f"{out}/delivered", ["upload_id", "batch_index"], batch_id)

    run_until_done(state, f"{out}/_checkpoint", handle, output_mode="update")
    return upload_delivery(spark, out)


def upload_delivery(spark: SparkSession, out_dir: str) -> DataFrame:
    """What has been delivered so far of each committed upload known so far."""
    found = read_current(spark, f"{out_dir}/delivered", DELIVERED).groupBy("upload_id").agg(
        F.max("dataset_id").alias("dataset_id"), F.count("batch_index").alias("n_batches"), F.min("received_at").alias("first_received_at")
    )
    return found.where("dataset_id is not null")
