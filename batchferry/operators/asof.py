"""Sums over whatever holds at given times, without joining times with spans.

A span adds its values to a running sum when it starts and takes them back when
it stops, so the sum at a time is that of the spans that hold then.  The work
grows with the number of spans and times, not with how many spans overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchferry.operators.slices import in_slices


def sums_at(spans: DataFrame, times: DataFrame, key: str, values: list[str]) -> DataFrame:
    """times (key, at and more) with the sums of `values` over the spans (key,
    start, stop and values) of the same key for which start <= at < stop; 0 where
    there are none.  Values should be whole numbers or decimals, whose sums are
    exact: what a span adds is then taken back without a trace."""
    started = spans.select(key, F.col("start").alias("at"), *values)
    stopped = spans.select(key, F.col("stop").alias("at"), *[(-F.col(v)).alias(v) for v in values])
    changes = started.unionByName(stopped).groupBy(key, "at").agg(*[F.sum(v).alias(v) for v in values])
    # At equal times, changes come before those who ask.
    both = changes.withColumn("_asks", F.lit(False)).unionByName(times.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    placed = in_slices(both, [key, "at", "_asks"])
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("slice", key).agg(*[F.sum(v).alias(v) for v in values])
    before = sums.select("slice", key, *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    upto = Window.partitionBy("slice", key).orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.select("slice", "_asks", *times.columns, *[F.coalesce(F.sum(v).over(upto), F.lit(0)).alias(v) for v in values])
    asked = running.where("_asks").join(before, ["slice", key])
    return asked.select(*times.columns, *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
