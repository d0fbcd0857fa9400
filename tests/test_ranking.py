"""Distributed positions against a plain sort."""

import random

from batchferry.operators.ranking import with_positions


def test_positions_match_a_sort_across_many_slices(spark):
    rng = random.Random(5)
    keys = [rng.randrange(-50, 50) for _ in range(300)] + [None] * 4 + [7] * 20
    rows = [(k, i) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k bigint, tie bigint").repartition(5)
    got = with_positions(df, ["k", "tie"], rows_per_slice=13).collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert sorted((r.pos, r.k, r.tie) for r in got) == [(i, k, t) for i, (k, t) in enumerate(expected)]


def test_positions_in_one_slice_and_when_empty(spark):
    df = spark.createDataFrame([(3.5,), (float("nan"),), (-1.0,)], "x double")
    assert sorted((r.pos, r.x) for r in with_positions(df, ["x"]).collect())[:2] == [(0, -1.0), (1, 3.5)]
    empty = spark.createDataFrame([], "x double")
    assert with_positions(empty, ["x"], rows_per_slice=1).collect() == []
