"""Approximate summaries against exact answers, and the trained models
against brute-force NumPy versions."""

import math
import unicodedata
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from batchferry.plans import records


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def record_rows(data_dir):
    return pq.read_table(f"{data_dir}/records.parquet").to_pylist()


def test_approx_distinct_within_five_percent(spark, data_dir):
    exact = {}
    for r in record_rows(data_dir):
        exact.setdefault(r["dataset_id"], set()).add(r["rec_id"])
    for row in records.approx_distinct_records(spark, data_dir).collect():
        n = len(exact[row.dataset_id])
        assert abs(row.approx_rec_ids - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_rank(spark, data_dir):
    values = {}
    for r in record_rows(data_dir):
        d = r["data"]
        if d is not None and not math.isnan(d):
            values.setdefault(r["dataset_id"], []).append(d)
    for row in records.approx_data_quantiles(spark, data_dir).collect():
        vals = sorted(values[row.dataset_id])
        n = len(vals)
        for q, got in [(0.5, row.q50), (0.9, row.q90), (0.99, row.q99)]:
            assert got in vals
            want_rank = math.ceil(q * n)
            lo = vals.index(got) + 1
            hi = n - vals[::-1].index(got)
            assert lo - 0.01 * n <= want_rank <= hi + 0.01 * n


def test_heavy_tags_meet_bounds(spark, data_dir):
    rows = record_rows(data_dir)
    n = len(rows)
    exact = Counter()
    for r in rows:
        t = r["tag"]
        if t is not None:
            f = unicodedata.normalize("NFC", t).strip().lower()
            if f:
                exact[f] += 1
    got = {r.norm_tag: r.approx_count for r in records.approx_heavy_tags(spark, data_dir).collect()}
    for tag, c in exact.items():
        if c > 0.01 * n:
            assert tag in got
        if c < 0.005 * n:
            assert tag not in got
    for tag, c in got.items():
        assert abs(c - exact[tag]) <= 0.001 * n


def test_heavy_tag_summary_error_bound_when_counters_overflow():
    import pyarrow as pa

    # Made-up tags: a few frequent ones among many rare spellings, with
    # case and white-space variants that fold together, over several batches.
    rng = np.random.default_rng(4)
    tags = [str(t) for t in rng.choice(["alpha", "Beta ", " gamma", "BETA", None, ""], 3000)]
    tags += [f"rare-{i}" for i in range(900)]
    rng.shuffle(tags)
    tags = [None if t == "None" else t for t in tags]
    batches = [pa.RecordBatch.from_pydict({"tag": tags[i : i + 250]}) for i in range(0, len(tags), 250)]
    limit = 7
    out = next(records._misra_gries(iter(batches), limit)).to_pylist()
    est = {r["norm_tag"]: r["count"] for r in out if not r["is_total"]}
    assert [r["count"] for r in out if r["is_total"]] == [len(tags)]
    assert len(est) <= limit
    exact = Counter(records.fold(t) for t in tags if t is not None and records.fold(t) is not None)
    for tag, c in exact.items():
        assert c - len(tags) / (limit + 1) <= est.get(tag, 0) <= c


def test_sample_by_label_counts(spark, data_dir):
    per = Counter(r["label"] for r in record_rows(data_dir))
    kept = Counter(r.label for r in records.sample_by_label(spark, data_dir).collect())
    for label, n in per.items():
        assert abs(kept[label] - 0.1 * n) <= 4 * math.sqrt(0.1 * 0.9 * n) + 1


def test_random_feature_counts_agree(spark, data_dir):
    for r in records.random_feature(spark, data_dir).collect():
        assert r.n_rows == r.n_in_range


def valid_matrix(data_dir):
    seen = {}
    for r in pq.read_table(f"{data_dir}/samples.parquet").to_pylist():
        seen.setdefault(r["sample_id"], r)
    ok = {
        k: r
        for k, r in seen.items()
        if r["features"] is not None and len(r["features"]) == 64 and not any(x is None or x != x for x in r["features"])
    }
    ids = sorted(ok)
    return ids, ok, np.array([ok[i]["features"] for i in ids], dtype=np.float32).astype(np.float64)


def lloyd(x, k, rng):
    centers = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d = np.min(((x[:, None, :] - np.array(centers)[None]) ** 2).sum(axis=2), axis=1)
        centers.append(x[rng.choice(len(x), p=d / d.sum())])
    centers = np.array(centers)
    for _ in range(300):
        assign = ((x[:, None, :] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([x[assign == c].mean(axis=0) if (assign == c).any() else centers[c] for c in range(k)])
        if np.allclose(new, centers):
            break
        centers = new
    return ((x - centers[assign]) ** 2).sum()
