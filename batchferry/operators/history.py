"""A table of all versions of each record with the time span in which they held.

A version is a record's row with its own ingest_ts; it holds from then until the
record's next version arrives.  Spans are derived from all versions anew at each
merge, so versions that arrive late, also in between stored ones, end the spans
before them and get the right end themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from batchferry.operators import snapshots
from batchferry.operators.slices import in_slices
from batchferry.operators.upserts import ORDER, latest_versions

VERSION = ["rec_id", "ingest_ts"]


def with_spans(rows: DataFrame) -> DataFrame:
    """The distinct versions among rows with valid_to, the ingest_ts of the same
    record's next version, null for its latest.  Of rows that share a version,
    the one that sorts last (see upserts) is kept."""
    versions = latest_versions(rows, VERSION, [c for c in ORDER if c not in VERSION])
    placed = in_slices(versions, VERSION)
    following = Window.partitionBy("slice").orderBy("place")
    heads = placed.groupBy("slice").agg(F.min(F.struct(*VERSION)).alias("head"))
    # One row for each slice: where the next one begins.
    heads = heads.select("slice", F.lead("head").over(Window.orderBy("slice")).alias("head"))
    after = F.coalesce(F.lead(F.struct(*VERSION)).over(following), F.col("head"))
    found = placed.join(heads, "slice").withColumn("_next", after)
    return found.select(*versions.columns, F.when(F.col("_next.rec_id") == F.col("rec_id"), F.col("_next.ingest_ts")).alias("valid_to"))


def merge_history(rows: DataFrame, target: str) -> None:
    """Merge rows, in any order and with repeats, into the history at target
    (created when missing).  Readers see the history before or after it."""
    stored = snapshots.current(rows.sparkSession, target, StructType(rows.schema.fields + [StructField("valid_to", TimestampType())]))
    snapshots.replace(with_spans(stored.drop("valid_to").unionByName(rows)), target)


def state_at(spark: SparkSession, target: str, time: dt.datetime) -> DataFrame:
    """The records as they were known at a time: one version of each at most."""
    history, at = snapshots.current(spark, target), F.lit(time)
    return history.where((F.col("ingest_ts") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_to")
