"""Exact neighbour search within groups against a plain all-pairs search, with
blocks small enough that every group spans several query and candidate
blocks."""

import random

import numpy as np
import pyarrow as pa
import pytest

from batchferry.operators import neighbors


def brute(queries, cands, k):
    out = set()
    for g, qid, qv in queries:
        found = []
        for cg, cid, cv in cands:
            if cg == g:
                d = float(np.sqrt(((np.float64(np.float32(qv)) - np.float64(np.float32(cv))) ** 2).sum()))
                found.append((d, cid))
        found.sort()
        for rank, (d, cid) in enumerate(found[:k], 1):
            out.add((qid, rank, cid, round(d, 9)))
    return out


def made_up(seed):
    rng = random.Random(seed)
    # Made-up vectors: group 1 has five tight clusters, repeated vectors and
    # exact ties; group 2 is spread out; group 3 has fewer candidates than k;
    # group 4 has queries but no candidates.
    dims = 8
    cands, queries = [], []
    centres = [[rng.uniform(-50, 50) for _ in range(dims)] for _ in range(5)]
    nid = 0
    for _ in range(400):
        c = rng.choice(centres)
        nid += 1
        cands.append((1, nid, [x + rng.gauss(0, 1) for x in c]))
    for _ in range(6):
        nid += 1
        cands.append((1, nid, list(cands[0][2])))
    for _ in range(150):
        nid += 1
        cands.append((2, nid, [rng.uniform(-10, 10) for _ in range(dims)]))
    for _ in range(3):
        nid += 1
        cands.append((3, nid, [rng.uniform(0, 1) for _ in range(dims)]))
    for g in (1, 1, 1, 2, 3, 4):
        for _ in range(30):
            nid += 1
            if g == 1:
                c = rng.choice(centres)
                queries.append((g, nid, [x + rng.gauss(0, 1.5) for x in c]))
            else:
                queries.append((g, nid, [rng.uniform(-10, 10) for _ in range(dims)]))
    nid += 1
    queries.append((1, nid, list(cands[0][2])))
    return queries, cands


@pytest.mark.parametrize("block_rows", [16, 2048])
def test_nearest_within_groups_equals_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", block_rows)
    queries, cands = made_up(3)
    schema = "g bigint, id bigint, v array<float>"
    q = spark.createDataFrame(queries, schema).repartition(3)
    c = spark.createDataFrame(cands, schema).repartition(4)
    got = neighbors.nearest_within_groups(q, c, "g", "id", "v", 5).collect()
    rounded = {(r.sample_id, r.rank, r.neighbor_id, round(r.distance, 9)) for r in got}
    assert len(got) == len(rounded)
    assert rounded == brute(queries, cands, 5)


def test_vectors_are_shuffled_once(spark):
    queries, cands = (spark.createDataFrame(rows, "g bigint, id bigint, v array<float>") for rows in made_up(4))
    plan = neighbors.nearest_within_groups(queries, cands, "g", "id", "v", 5)._jdf.queryExecution().executedPlan().toString()
    # Queries, candidates and what the pairs of blocks found.
    assert plan.count("Exchange hashpartitioning") == 3


def test_blocks_hold_as_many_queries_as_candidates(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 32)
    vectors = spark.createDataFrame([(1, i % 2 == 0) for i in range(80)] + [(2, True), (3, False)], "_g bigint, _query boolean")
    assert [tuple(r) for r in neighbors._block_counts(vectors).collect()] == [(1, 2, 2)]


def test_vectors_without_a_group_have_no_neighbours(spark):
    rows = spark.createDataFrame([(None, 1, [0.0]), (None, 2, [1.0]), (7, 3, [2.0]), (7, 4, [3.0]), (7, 4, [3.0])], "g bigint, id bigint, v array<float>")
    found = neighbors.nearest_within_groups(rows.where("id < 4"), rows.where("id in (2, 4)"), "g", "id", "v", 5).collect()
    assert [tuple(r) for r in found] == [(3, 1, 4, 1.0), (3, 2, 4, 1.0)]


def block(q, c, k):
    """What a task finds for one pair of blocks, and a plain search of the same."""
    row = {"q_ids": list(range(len(q))), "q_vecs": q.tolist(), "c_ids": list(range(len(c))), "c_vecs": c.tolist()}
    kinds = {"q_ids": pa.list_(pa.int64()), "c_ids": pa.list_(pa.int64()), "q_vecs": pa.list_(pa.list_(pa.float32())), "c_vecs": pa.list_(pa.list_(pa.float32()))}
    batch = pa.RecordBatch.from_pylist([row], pa.schema(list(kinds.items())))
    found = [r for b in neighbors._block_top_k(k)([batch]) for r in zip(*(col.to_pylist() for col in b.columns), strict=True)]
    with np.errstate(invalid="ignore"):
        d = np.sqrt(((q.astype(float)[:, None] - c.astype(float)) ** 2).sum(axis=2))
    order = np.argsort(d, axis=1, kind="stable")[:, :k]
    return found, [(i, int(j), float(d[i, j])) for i in range(len(q)) for j in order[i]]


def test_rounding_and_copies_lose_no_neighbour():
    # Made-up vectors far from the origin, where single precision can't tell
    # near candidates apart; every third one is a copy of the first.
    rng = np.random.default_rng(5)
    c = (1000 + rng.normal(0, 0.01, (5000, 64))).astype(np.float32)
    c[::3] = c[0]
    q = np.concatenate((c[:20], (1000 + rng.normal(0, 0.01, (280, 64))).astype(np.float32)))
    found, expected = block(q, c, 5)
    assert sorted(found) == sorted(expected)


def test_huge_and_infinite_vectors_are_compared_too():
    rng = np.random.default_rng(6)
    c = rng.normal(0, 1, (50, 4)).astype(np.float32)
    c[3], c[4], c[5, 0] = 1e30, 2e30, np.inf
    q = np.concatenate((c[:7], rng.normal(0, 1, (3, 4)).astype(np.float32)))
    found, expected = block(q, c, 5)
    # Each kind of candidate may add its own k; the nearest of all are among them.
    nearest = [r for i in range(len(q)) for r in sorted((r for r in found if r[0] == i), key=lambda r: (r[2] != r[2], r[2], r[1]))[:5]]
    assert repr(nearest) == repr(expected)


def test_few_distances_are_measured_one_by_one():
    rng = np.random.default_rng(7)
    q, c = (rng.normal(0, 1, (n, 64)) for n in (300, 30000))
    assert sum(len(rows) for rows, _ in neighbors._near(q, c, 5)) < 100 * len(q)
