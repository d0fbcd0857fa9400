"""Rows in one global order, dealt out in slices that single tasks can hold.

A window over a key sorts all of the key's rows in one task.  Here Spark deals
the rows by ranges of the order instead, so a key with a large share of them is
spread over many slices, and jobs work within slices and join what they need
from the neighbouring ones, which is one small row for each slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchferry.session import work_dir

#: monotonically_increasing_id() counts a task's rows in these lower bits.
ROW_BITS = (1 << 33) - 1


def in_slices(df: DataFrame, order: list[str]) -> DataFrame:
    """df with the columns `slice` and `place` (both long, from 0): by slice,
    then place, the rows are sorted by `order`.

    Equal rows may lie in different slices.  The result is a table in the shared
    work folder: the ranges are sampled, so they must not be dealt out twice."""
    tie = F.xxhash64(*df.columns)
    ranged = df.repartitionByRange(*order, tie).sortWithinPartitions(*order)
    number = F.monotonically_increasing_id()
    placed = ranged.withColumn("slice", F.spark_partition_id().cast("long")).withColumn("place", number.bitwiseAND(F.lit(ROW_BITS)))
    path = work_dir(df.sparkSession, "slices")
    placed.write.parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)
