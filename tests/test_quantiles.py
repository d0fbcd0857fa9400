"""Exact grouped order statistics against a plain sort, with the bracket
narrowing forced by a tiny band size."""

import math
import random

import pytest
from pyspark.sql import functions as F

from batchferry.operators.quantiles import lower_quantile


def brute(rows, q):
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    return {g: sorted(vs)[max(1, math.ceil(q * len(vs))) - 1] for g, vs in groups.items()}


@pytest.mark.parametrize("q", [0.5, 0.9, 0.01, 1.0])
def test_lower_quantile_with_a_hot_repeated_value(spark, q):
    rng = random.Random(11)
    # Made-up values: group 1 is mostly one repeated value, group 2 is spread
    # out with nulls, group 3 has a single value and group 4 only nulls.
    rows = [(1, 5.0)] * 400 + [(1, rng.uniform(0, 10)) for _ in range(200)]
    rows += [(2, rng.gauss(0, 3)) for _ in range(500)] + [(2, None)] * 20
    rows += [(3, -2.5), (4, None)]
    df = spark.createDataFrame(rows, "g bigint, v double").repartition(4)
    got = {r.g: r.m for r in lower_quantile(df, ["g"], "v", q, "m", band_rows=30).collect()}
    assert got == brute(rows, q)


def test_lower_quantile_with_given_counts(spark):
    rng = random.Random(5)
    # Made-up values; group 2 has only nulls, so its given count is zero.
    rows = [(1, rng.uniform(0, 100)) for _ in range(300)] + [(2, None)] * 3 + [(3, 7.0)] * 50
    df = spark.createDataFrame(rows, "g bigint, v double").repartition(3)
    counts = df.groupBy("g").agg(F.count("v").alias("_n"))
    got = {r.g: r.m for r in lower_quantile(df, ["g"], "v", 0.5, "m", band_rows=40, counts=counts).collect()}
    assert got == brute(rows, 0.5)
