"""Repeated passages against counting every string of small made-up documents."""

import random
from collections import Counter

import pytest

from batchferry.llm import repeats


def plain(texts, length):
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return out


def test_suffix_array_is_sorted():
    rng = random.Random(1)
    for alphabet in (b"a", b"ab", b"abcz\x00\xff"):
        for n in (1, 2, 3, 50, 400):
            text = bytes(rng.choice(alphabet) for _ in range(n))
            order = sorted(range(n), key=lambda i: text[i:])
            assert repeats.suffix_array(text, n).tolist() == order
            wanted = repeats.np.array([rng.random() < 0.3 for _ in range(n)])
            some = repeats.suffix_array(text, n, wanted).tolist() if wanted.any() else []
            assert some == [i for i in order if i in set(some)] and set(repeats.np.flatnonzero(wanted)) <= set(some)


@pytest.mark.parametrize("group", [3, 4000])
def test_same_as_counting_all_strings(spark, monkeypatch, group):
    rng = random.Random(group)
    monkeypatch.setattr(repeats, "PIECE", 256)
    monkeypatch.setattr(repeats, "ARRAY_BYTES", 2000)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (19, 20, 21, 60, 300)]
    texts = [text(rng.choice([5, 100])) + rng.choice(shared) + text(rng.choice([0, 30, 400])) for _ in range(60)]
    texts += [texts[0], texts[0] + "x", None, "", "short", "a" * 500, "ab" * 40, "é" * 30, text(30) * 2, text(3000)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[3]), (5, texts[5])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int")
    got = repeats.without_spans(docs, repeats.repeated_spans(docs, 20, group)).collect()
    want = [(i, *w) for (i, _), w in zip(rows, plain([(t or "").encode() for _, t in rows], 20), strict=True)]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted((tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r)) for r in got), key=order) == sorted(want, key=order)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_spans(docs, repeats.repeated_spans(docs)).count() == 0
