"""Top-k search against scoring every pair of small made-up vectors."""

import math
import random

from pyspark.sql import functions as F

from batchferry.llm import search


def expected(rows, k):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, q in whole:
        if i % 10 == 0:
            found = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), j) for j, v in whole if j != i and len(v) == len(q))[:k]
            out += [(i, n, j, -s) for n, (s, j) in enumerate(found, 1)]
    return sorted(out)


def test_same_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 7)
    rng = random.Random(3)
    vector = lambda n: [rng.choice([0.5, -0.25, rng.gauss(0, 1)]) for _ in range(n)]
    rows = [(i, vector(6)) for i in range(1500)] + [(i + 2000, [float(i % 3)] * 6) for i in range(60)]
    rows += [(3000, None), (3010, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (3020, [math.nan] * 6), (3030, [math.inf] * 6), (3040, []), (3041, []), (3050, vector(4)), (None, vector(6)), (3051, vector(4)), (3060, [1e6] * 6), (20, vector(6))]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, rank int")
    got = search.top_k(df.repartition(5), F.col("vec_id") % 10 == 0, k=4)
    assert sorted(map(tuple, got.collect())) == expected(rows, 4)
    assert search.top_k(df.limit(0), F.lit(True)).count() == 0
