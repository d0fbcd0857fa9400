"""Round trips through the dataset store: the demo job on real rows, putting
and reading a dataset under its registered name, concatenation, exchange,
atomic overwrite, per-dataset verification and puts whose tasks fail and
retry.

Every job writes into a fresh store under the session's shared checkpoint
folder, so a descriptor starts empty and runs never see each other's data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchferry.operators.clustering import STREAM_ROWS, delete_before, put_by_time
from batchferry.operators.datasets import concat, exchange, get, get_many, put, put_routed
from batchferry.plans.records import RECORD_COLUMNS, valued
from batchferry.plans.tables import load
from batchferry.session import work_dir

DEFAULT_DATASET = 1007
ROWS_PER_STREAM = 1_000_000


def fresh_store(spark: SparkSession, name: str) -> str:
    return work_dir(spark, name)


def descriptor_of(spark: SparkSession, data_dir: str, dataset_id: int) -> str:
    row = load(spark, data_dir, "datasets").where(F.col("dataset_id") == dataset_id).select("descriptor").first()
    if row is None:
        raise KeyError(f"dataset {dataset_id} is not registered")
    return row["descriptor"]


def demo_round_trip(spark: SparkSession, data_dir: str, preview: bool = True) -> DataFrame:
    """Derive label = rec_id % 2 and keep data, write the rows as one dataset
    (one stream per input partition), then read every endpoint once and show
    a preview of ten rows."""
    rows = load(spark, data_dir, "records").select((F.col("rec_id") % 2).alias("label"), "data")
    location = fresh_store(spark, "demo")
    put(rows, location, "labelled-rows")
    back = get(spark, location, "labelled-rows")
    if preview:
        back.show(10)
    return back


def put_records_dataset(spark: SparkSession, data_dir: str, dataset_id: int = DEFAULT_DATASET) -> DataFrame:
    """Append one dataset's records under its registered name, taken verbatim,
    and read the stored dataset back."""
    name = descriptor_of(spark, data_dir, dataset_id)
    rows = load(spark, data_dir, "records").where(F.col("dataset_id") == dataset_id)
    location = fresh_store(spark, "put")
    put(rows, location, name)
    return get(spark, location, name)


def label_summary_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip (label, data) through a dataset, then per parity label count
    rows and valued rows and sum data in integer hundredths."""
    back = demo_round_trip(spark, data_dir, preview=False)
    cents = F.round(F.col("data") * 100).cast("long")
    return back.groupBy("label").agg(
        F.count("*").alias("n_rows"),
        F.sum(valued().cast("long")).alias("n_valued"),
        F.coalesce(F.sum(F.when(valued(), cents)), F.lit(0)).alias("total_cents"),
    )


def concat_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store two overlapping slices of records as datasets, read both back
    and concatenate them, keeping duplicates."""
    rec = load(spark, data_dir, "records")
    location = fresh_store(spark, "concat")
    put(rec.where(F.col("dataset_id") == DEFAULT_DATASET), location, "slice-a")
    put(rec.where(F.col("part_no") == 0), location, "slice-b")
    return concat(get(spark, location, "slice-a"), get(spark, location, "slice-b"))


def exchange_records(spark: SparkSession, data_dir: str, dataset_id: int = DEFAULT_DATASET, put_descriptor: str = "exchange-in", get_descriptor: str | None = None) -> DataFrame:
    """Upload one dataset's records under a put name, then read the get name
    (by default the same) once, after every upload is published."""
    rows = load(spark, data_dir, "records").where(F.col("dataset_id") == dataset_id)
    return exchange(rows, fresh_store(spark, "exchange"), put_descriptor, get_descriptor or put_descriptor)


def overwrite_dataset_refresh(spark: SparkSession, data_dir: str, dataset_id: int = DEFAULT_DATASET) -> DataFrame:
    """Write a dataset's records, then replace them with its label-1 records
    in one atomic overwrite, and read what the dataset holds."""
    rec = load(spark, data_dir, "records").where(F.col("dataset_id") == dataset_id)
    location = fresh_store(spark, "overwrite")
    put(rec, location, "refresh")
    put(rec.where(F.col("label") == 1), location, "refresh", mode="overwrite")
    return get(spark, location, "refresh")


def multiset_diff(source: DataFrame, read: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key: rows in each input, and rows missing from or extra in the
    read-back, counted with multiplicity.  One aggregation over both inputs;
    grouping treats null = null and NaN = NaN."""
    both = source.select(*columns, F.lit(1).alias("_s"), F.lit(0).alias("_r")).unionByName(
        read.select(*columns, F.lit(0).alias("_s"), F.lit(1).alias("_r"))
    )
    per_row = both.groupBy(*columns).agg(F.sum("_s").alias("_s"), F.sum("_r").alias("_r"))
    return per_row.groupBy(key).agg(
        F.sum("_s").alias("n_source"),
        F.sum("_r").alias("n_read"),
        F.sum(F.greatest(F.col("_s") - F.col("_r"), F.lit(0))).alias("n_missing"),
        F.sum(F.greatest(F.col("_r") - F.col("_s"), F.lit(0))).alias("n_extra"),
    )


def dataset_round_trip_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dataset_id's records under its own name in one job, read all
    of them back through their endpoints, and report differences per dataset."""
    rec = load(spark, data_dir, "records")
    location = fresh_store(spark, "verify")
    routed = rec.withColumn("_name", F.concat(F.lit("dataset-"), F.col("dataset_id").cast("string")))
    names = put_routed(routed, location, "_name", rows_per_stream=ROWS_PER_STREAM)
    back = get_many(spark, location, names).drop("descriptor")
    return multiset_diff(rec, back, "dataset_id", RECORD_COLUMNS)


def put_with_task_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all records as one dataset and state what it holds.

    A task that fails is retried, and each attempt uploads a stream of its own;
    only one stream per partition is published.  So whatever failed on the way,
    the result has one row per dataset with no missing and no extra rows."""
    rec = load(spark, data_dir, "records")
    location = fresh_store(spark, "retries")
    put(rec, location, "retried")
    back = get(spark, location, "retried")
    return multiset_diff(rec, back, "dataset_id", RECORD_COLUMNS)



def cluster_datasets_by_time(spark: SparkSession, data_dir: str, stream_rows: int = STREAM_ROWS, location: str | None = None) -> DataFrame:
    """Store every dataset's records, named by its id, in streams of equal size
    that follow each other in event time, and list the streams.  Reading a time
    range of a dataset then opens only the streams that overlap it."""
    rows = load(spark, data_dir, "records").withColumn("_name", F.col("dataset_id").cast("string"))
    listing = put_by_time(rows, location or fresh_store(spark, "by-time"), "_name", "event_ts", stream_rows)
    return listing.select(
        F.col("descriptor").cast("long").alias("dataset_id"),
        "stream_index",
        "n_rows",
        F.col("first_time").alias("first_event_ts"),
        F.col("last_time").alias("last_event_ts"),
    )


EXPIRY_TIME = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def expire_dataset_rows(
    spark: SparkSession, data_dir: str, at: dt.datetime = EXPIRY_TIME, stream_rows: int = STREAM_ROWS, location: str | None = None
) -> DataFrame:
    """Store every dataset's records, named by its id, then delete what is older
    than the dataset's retention period at a given time, print how many rows each
    lost, and read what all datasets still hold."""
    location = location or fresh_store(spark, "expiry")
    names = [str(r.dataset_id) for r in cluster_datasets_by_time(spark, data_dir, stream_rows, location).select("dataset_id").distinct().collect()]
    expire(spark, data_dir, location, names, at).show()
    return get_many(spark, location, names).select(*RECORD_COLUMNS)


def expire(spark: SparkSession, data_dir: str, location: str, names: list[str], at: dt.datetime) -> DataFrame:
    """Delete expired rows from the stored datasets `names` (ids); returns the
    rows deleted from each that has a retention period."""
    periods = load(spark, data_dir, "datasets").where("retention_days is not null").select("dataset_id", "retention_days").collect()
    limits = {str(r.dataset_id): at - dt.timedelta(days=r.retention_days) for r in periods}
    return delete_before(spark, location, {n: limits[n] for n in names if n in limits}, "event_ts")
