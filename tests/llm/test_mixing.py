"""The mix keeps its targets, repeats nothing too often and loses no text."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from batchferry.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_targets_stop_at_twice_a_source():
    assert mixing.targets_of([100, 100, 100]) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.targets_of([10, 1000]) == pytest.approx([20, 1495])
    assert mixing.targets_of([0, 5]) == pytest.approx([0, 7.5])
    assert mixing.targets_of([]) == []


def test_permutation_hits_every_index_once():
    for size in (1, 2, 3, 17, 64, 1000):
        found = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 9))
        assert sorted(found.tolist()) == list(range(size))


def test_shards_use_up_every_source():
    counts = mixing.draw_shards([1000, 10, 0, 333], 100, 1)
    assert counts.sum(axis=0).tolist() == [1000, 10, 0, 333]
    assert counts.sum(axis=1)[:-1].tolist() == [100] * (len(counts) - 1)


def test_blocks_hold_the_documents_words(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", None, "é"]), " ".join(f"{i}.{k}" for k in range(rng.choice([0, 1, 5, 70, 400])))) for i in range(200)]
    rows += [(500, "a", None), (501, "a", " \n "), (502, "z", "\tone word\n"), (None, "b", "no id here"), rows[3], (503, "a", "long " * 60_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, source string, text string, number int")
    blocks = mixing.mixed_blocks(docs, block=16, shard=500).collect()
    again = mixing.mixed_blocks(docs.repartition(7), block=16, shard=500).collect()
    assert sorted(map(repr, blocks)) == sorted(map(repr, again))
    assert len({(b.shard, b.slot) for b in blocks}) == len(blocks)
    taken, by_source = Counter(), Counter()
    for b in blocks:
        words = WORD.findall(b.text)
        assert len(words) == b.n_words <= 16
        taken.update(words)
        by_source[b.source] += len(words)
    own, size = Counter(), defaultdict(int)
    for _, source, text in set(rows):
        own.update(WORD.findall(text or ""))
        size[source] += len(WORD.findall(text or ""))
    assert all(taken[w] <= 2 * n for w, n in own.items()) and set(taken) <= set(own)
    names = sorted(size, key=lambda s: (s is None, s or ""))
    for name, target in zip(names, mixing.targets_of([size[s] for s in names]), strict=True):
        assert abs(by_source[name] - target) <= 32


def test_spans_are_shuffled_once_on_their_way_to_the_texts(spark):
    docs = spark.createDataFrame([(1, "a", "one two three"), (None, None, "four")], "doc_id long, source string, text string")
    plan = mixing.mixed_blocks(docs)._jdf.queryExecution().executedPlan().toString()
    lines = [line.lstrip(" :+-") for line in plan.splitlines()]
    gathered = next(i for i, line in enumerate(lines) if "functions=[collect_list(" in line)
    assert lines[gathered - 1].startswith("Sort [")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mixed_blocks(docs).count() == 0
    assert mixing.mixed_blocks(spark.createDataFrame([(1, None, None)], docs.schema)).count() == 0


def test_each_document_gives_what_the_blocks_hold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 4)
    rng = random.Random(9)
    rows = [(i, rng.choice("aab"), " ".join(f"{i}.{k}" for k in range(rng.choice([0, 3, 90, 700])))) for i in range(150)] + [(900, None, "900.0 900.1"), (901, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(mixing.joined_blocks, "__defaults__", (16, 100, 0))
    held = Counter(w.split(".")[0] for b in mixing.mixed_blocks(docs, block=16, shard=100).collect() for w in WORD.findall(b.text))
    assert mixing.mixed_blocks(docs, block=16, shard=100).select("shard").distinct().count() > 8
    found = mixing.mix_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.taken for r in found} == {i: held[str(i)] for i, *_ in rows}
    assert {r.doc_id: r.size for r in found} == {i: len(WORD.findall(text or "")) for i, _, text in rows}
    assert all(r.taken <= 2 * r.size for r in found)
    by_source = defaultdict(int)
    for r in found:
        by_source[r.target] += r.taken
    assert all(abs(taken - target) <= 32 for target, taken in by_source.items())
