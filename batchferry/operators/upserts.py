"""Upserting rows into a current-state table that has one row per key.

Which version is latest: the one that sorts last by the columns of `order`.
For records, the default, that is the greatest ingest_ts, then event_ts, data,
label, part_no, dataset_id, tag and body, with nulls lowest, NaN above every
number and strings by code point.  This is the order Spark uses to compare
structs, so the choice is one `max` over a struct, combined map-side before any
shuffle.  Merging the same rows again, or in another order, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchferry.operators import snapshots

KEYS = ("rec_id",)
ORDER = ["ingest_ts", "event_ts", "data", "label", "part_no", "dataset_id", "tag", "body"]


def latest_versions(rows: DataFrame, keys: Sequence[str] = KEYS, order: Sequence[str] = ORDER) -> DataFrame:
    """One row per key, the one that sorts last by order."""
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_v"))
    return best.select(*keys, "_v.*").select(*[c for c in rows.columns if c in {*keys, *order}])


def merge_latest(
    spark: SparkSession, updates: DataFrame, target: str, keys: Sequence[str] = KEYS, order: Sequence[str] = ORDER
) -> None:
    """Merge updates into the table at target (created when missing).  Columns
    are those of keys and order."""
    updates = updates.select(*[c for c in updates.columns if c in {*keys, *order}])
    stored = snapshots.current(spark, target, updates.schema)
    snapshots.replace(latest_versions(stored.unionByName(updates), keys, order), target)


def read_current(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """The table at target.  With a schema, its columns are returned, and a
    missing table is an empty one."""
    found = snapshots.current(spark, target, schema)
    return found.select(*schema.names) if schema else found
