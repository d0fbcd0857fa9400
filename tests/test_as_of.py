"""Sums over spans that hold at given times."""

import random
from decimal import Decimal

from batchferry.operators.asof import sums_at


def test_sums_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    spans = [(rng.choice("aab"), s := rng.randrange(50), s + rng.randrange(1, 20), Decimal(rng.randrange(-99, 99)) / 8) for _ in range(300)]
    times = [(rng.choice("abc"), rng.randrange(-5, 80), n) for n in range(100)] + [("a", 10, 7), ("a", 10, 7)]
    found = sums_at(
        spark.createDataFrame(spans, "key string, start long, stop long, v decimal(20, 4)").repartition(5),
        spark.createDataFrame(times, "key string, at long, id long"), "key", ["v"],
    )
    expected = [(k, at, n, sum((v for key, a, b, v in spans if key == k and a <= at < b), Decimal(0))) for k, at, n in times]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_spans_and_no_times(spark):
    spans = spark.createDataFrame([], "key string, start long, stop long, v long")
    times = spark.createDataFrame([("a", 1)], "key string, at long")
    assert [tuple(r) for r in sums_at(spans, times, "key", ["v"]).collect()] == [("a", 1, 0)]
    assert sums_at(spans, times.limit(0), "key", ["v"]).count() == 0
