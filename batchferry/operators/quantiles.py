"""Exact order statistics per group without sorting a whole group in one task.

A group may hold a third of all rows, so ranking it with a window would put it
in a single task.  Instead each group's target rank is bracketed with a
mergeable quantile summary (a partial aggregation), rows below the bracket are only
counted, and the bracket is narrowed with a fresh sketch of the rows inside it
until every group's band is small or stops shrinking.  Only the final band is ranked with a
window, over its distinct values and their counts, so a group made mostly of
one repeated value is still one small task.  The result is exact: a bracket
that misses its rank is widened back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchferry.session import checkpoint_root

BAND_ROWS = 2_000_000


def lower_quantile(
    df: DataFrame,
    groups: list[str],
    value: str,
    q: float,
    out: str,
    band_rows: int = BAND_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Per group, the value at rank ceil(q * n) in ascending order (n = non-null
    values).  Groups with no values are left out.

    counts, when given, holds the groups and their non-null counts as _n
    (say from an aggregation the caller runs anyway), saving a pass."""
    vals = df.select(*groups, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    if counts is None:
        counts = vals.groupBy(*groups).agg(F.count("*").alias("_n"))
    state = (
        counts.where(F.col("_n") > 0)
        .select(
            *groups,
            F.greatest(F.lit(1), F.ceil(F.lit(q) * F.col("_n"))).cast("long").alias("_k"),
            F.lit(None).cast("double").alias("_lo"),
            F.lit(None).cast("double").alias("_hi"),
            F.col("_n").alias("_band"),
        )
    )
    state, before = _settled(state), None
    # Rows left in wide bands; a band of one repeated value can't get narrower.
    while (left := state.where(F.col("_band") > band_rows).agg(F.sum("_band")).first()[0]) and left != before:
        state, before = _settled(_narrow(vals, state, groups, band_rows)), left
    # Rank distinct values with their counts (combined map-side), so a band
    # of many equal values, which no bracket can narrow, is one row.
    band = _in_band(vals, state, groups).groupBy(*groups, "_k", "_v").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        band.withColumn("_upto", F.sum("_c").over(w))
        .where((F.col("_upto") >= F.col("_k")) & (F.col("_upto") - F.col("_c") < F.col("_k")))
        .select(*groups, F.col("_v").alias(out))
    )


def _settled(state: DataFrame) -> DataFrame:
    """The groups' brackets, kept in the session's shared checkpoint folder."""
    checkpoint_root(state.sparkSession)
    return state.checkpoint()


def _in_band(vals: DataFrame, state: DataFrame, groups: list[str]) -> DataFrame:
    joined = vals.join(state.select(*groups, "_k", "_lo", "_hi"), groups)
    inside = (F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo"))) & (F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi")))
    return joined.where(inside)


GRID = 200


def _narrow(vals: DataFrame, state: DataFrame, groups: list[str], band_rows: int) -> DataFrame:
    band = _in_band(vals, state, groups)
    grid = [i / GRID for i in range(GRID + 1)]
    sk = band.groupBy(*groups).agg(F.percentile_approx("_v", grid, 10000).alias("_sk"))
    big = state.join(sk, groups)
    pos = F.col("_k") / F.col("_band") * GRID
    lo_idx = F.greatest(F.lit(0), F.floor(pos).cast("int") - 1)
    hi_idx = F.least(F.lit(GRID), F.ceil(pos).cast("int") + 1)
    proposal = big.select(
        *groups,
        "_k",
        "_lo",
        "_hi",
        "_band",
        F.element_at("_sk", lo_idx + 1).alias("_nlo"),
        F.element_at("_sk", hi_idx + 1).alias("_nhi"),
    ).where(F.col("_band") > band_rows)
    counts = (
        band.join(proposal.select(*groups, "_nlo", "_nhi"), groups)
        .groupBy(*groups)
        .agg(
            F.sum((F.col("_v") < F.col("_nlo")).cast("long")).alias("_below"),
            F.sum(((F.col("_v") >= F.col("_nlo")) & (F.col("_v") <= F.col("_nhi"))).cast("long")).alias("_mid"),
        )
    )
    checked = proposal.join(counts, groups)
    ok = (F.col("_below") < F.col("_k")) & (F.col("_k") <= F.col("_below") + F.col("_mid"))
    narrowed = checked.select(
        *groups,
        F.when(ok, F.col("_k") - F.col("_below")).otherwise(F.col("_k")).alias("_k"),
        F.when(ok, F.col("_nlo")).otherwise(F.col("_lo")).alias("_lo"),
        F.when(ok, F.col("_nhi")).otherwise(F.col("_hi")).alias("_hi"),
        F.when(ok, F.col("_mid")).otherwise(F.col("_band")).alias("_band"),
    )
    small = state.where(F.col("_band") <= band_rows)
    return small.unionByName(narrowed)
