"""Datasets made from the warehouse's tables: order lines joined with what they
refer to, and user events gathered into sessions.  Both are stored as Arrow
datasets and read back whole.

Times in these tables have no zone; they stay as they are in any session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchferry.operators.datasets import exchange
from batchferry.plans.tables import load
from batchferry.session import work_dir

LINE_COLUMNS = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount", "l_shipdate"]
FOUND_COLUMNS = ["o_orderdate", "o_custkey", "c_mktsegment", "n_name", "r_name"]


def put_order_facts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Store every order line with its order, customer, nation and region as one
    dataset, and read it back.  A line stays when one of them is missing; the
    columns from there on are null.  options: those of put()."""
    lines, orders, customers, nations, regions = (load(spark, data_dir, t) for t in ("lineitem", "orders", "customer", "nation", "region"))
    places = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left")
    buyers = customers.join(places, F.col("c_nationkey") == F.col("n_nationkey"), "left")
    # Lines are joined last: the widest table is shuffled once, by order.
    known = orders.join(buyers, F.col("o_custkey") == F.col("c_custkey"), "left").select("o_orderkey", *FOUND_COLUMNS)
    facts = lines.join(known, F.col("l_orderkey") == F.col("o_orderkey"), "left").select(*LINE_COLUMNS, *FOUND_COLUMNS)
    return exchange(facts, work_dir(spark, "order-facts"), "order-facts", "order-facts", **options)


EVENT_FIELDS = ["ts", "event_id", "event_type", "value", "props"]


def session_starts(events: DataFrame, gap: str) -> DataFrame:
    """For every user and stretch of time as long as `gap` that has events:
    user_id, stretch and started_at, the start of the session they belong to.

    Events in one stretch are never further apart than the gap, so they share a
    session, and sessions follow from each stretch's first and last event: a busy
    user is a row for each stretch, not for each event."""
    stretches = events.groupBy("user_id", F.window("ts", gap).start.alias("stretch")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    pause = F.col("first") > F.lag("last").over(in_order) + F.expr(f"INTERVAL {gap}")
    starts = stretches.withColumn("start", F.when(F.coalesce(pause, F.lit(True)), F.col("first")))
    return starts.select("user_id", "stretch", F.last("start", ignorenulls=True).over(in_order).alias("started_at"))


def sessions(events: DataFrame, gap: str = "12 hours") -> DataFrame:
    """One row for each user's events that follow each other within `gap`:
    user_id, started_at and the sorted events.  Repeated events count once;
    those without user or time belong to no session."""
    placed = events.where("user_id is not null and ts is not null")
    starts = session_starts(placed, gap)
    rows = placed.distinct().withColumn("stretch", F.window("ts", gap).start).join(starts, ["user_id", "stretch"])
    return rows.groupBy("user_id", "started_at").agg(F.sort_array(F.collect_list(F.struct(*EVENT_FIELDS))).alias("events"))


def put_event_sessions(spark: SparkSession, data_dir: str, gap: str = "12 hours", unplaced: str | None = None, **options) -> DataFrame:
    """Store all users' sessions as one dataset and read it back.  Events without
    user or time go to a Parquet table at `unplaced`, by default in the session's
    work folder.  options: those of put()."""
    events = load(spark, data_dir, "events")
    events.where("user_id is null or ts is null").distinct().write.parquet(unplaced or work_dir(spark, "events-unplaced"))
    return exchange(sessions(events, gap), work_dir(spark, "sessions"), "sessions", "sessions", **options)
