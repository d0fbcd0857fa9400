"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from batchferry.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top=10):
    held = [(d, Counter(words), len(words)) for d, text in docs if (words := terms(text))]
    n_docs, total = len(held), sum(n for *_, n in held)
    df = Counter(t for _, counts, _ in held for t in counts)
    rows = []
    for item_id, text in set(items):
        found = []
        for doc_id, counts, n in held:
            m = 25 + 75 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text))
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        rows += [(item_id, k, d, -s) for k, (s, _, d) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows, key=repr)


def made_up(rng, n):
    words = [f"w{k}" for k in range(60)] + ["É", "naïve", "漢字", "X9"]
    return " ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=n))


@pytest.mark.parametrize("block_terms", [5, 4096])
def test_ranks_equal_a_plain_search(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranking, "LEAF", 4)
    rng = random.Random(3)
    docs = [(i, made_up(rng, rng.choice([1, 3, 20, 200]))) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [docs[5], (None, docs[7][1]), (2000, None), (2001, " .,; "), (2002, "w1 " * 100_000)]
    items = [(i, made_up(rng, rng.choice([1, 4, 30]))) for i in range(12)] + [(90, docs[7][1]), (91, None), (92, "unseen"), (90, docs[7][1]), (None, "W1, w1!")]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, rank int, n int").repartition(3)
    found = ranking.ranked(frame, spark.createDataFrame(items, "item_id long, text string"), block_terms=block_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert ranking.ranked(docs.limit(0), items).count() == 0
    assert ranking.ranked(docs, items.limit(0)).count() == 0
    assert ranking.ranked(docs, items).count() == 1


def test_small_tables(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = plain([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert sorted(map(tuple, ranking.rank_for_benchmark(spark, sf001).collect()), key=repr) == expected
