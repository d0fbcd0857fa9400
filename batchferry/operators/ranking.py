"""Exact positions of rows in a sort order, without a one-partition window.

`row_number()` over a window with no partition moves every row into a
single task.  Here approximate quantiles of the leading sort column cut it
into slices of about `rows_per_slice` rows; each slice is numbered by a
window partitioned by slice, and the row counts of earlier slices are added.
The driver sees one quantile cut and one count per slice, never the rows.
Rows with equal leading values fall in the same slice, so the order is exact
for any further sort columns too.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 1_000_000


def with_positions(
    df: DataFrame, order: list[str], name: str = "pos", rows: int | None = None, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """df with a column `name`: the 0-based position of each row when sorted
    by `order` (ascending).  The leading column must be numeric; ties on all
    of `order` are numbered in no set order."""
    lead = order[0]
    rows = df.count() if rows is None else rows
    slices = max(1, math.ceil(rows / rows_per_slice))
    if slices > 1:
        probs = [i / slices for i in range(1, slices)]
        cuts = df.agg(F.percentile_approx(F.col(lead).cast("double"), probs, 10 * slices)).first()[0] or []
        cuts = sorted({c for c in cuts if c is not None})
    else:
        cuts = []
    if cuts:
        splits = [-math.inf, *cuts, math.inf]
        bucketed = Bucketizer(splits=splits, inputCol="_lead", outputCol="_bucket", handleInvalid="keep").transform(
            df.withColumn("_lead", F.col(lead).cast("double"))
        )
        sliced = bucketed.withColumn("_slice", F.col("_bucket").cast("int")).drop("_lead", "_bucket")
    else:
        sliced = df.withColumn("_slice", F.lit(0))
    # Nulls sort first, so they form slice -1.
    sliced = sliced.withColumn("_slice", F.when(F.col(lead).isNull(), F.lit(-1)).otherwise(F.col("_slice")))
    counts = sorted(tuple(r) for r in sliced.groupBy("_slice").count().collect())
    starts, total = [], 0
    for s, n in counts:
        starts.append((s, total))
        total += n
    rank = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    offsets = df.sparkSession.createDataFrame(starts, "_slice int, _start long")
    return sliced.withColumn("_rank", rank).join(offsets, "_slice").withColumn(name, F.col("_start") + F.col("_rank") - 1).drop("_slice", "_rank", "_start")
