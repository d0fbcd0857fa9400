"""Periodic runs against a search over every period and place."""

import hashlib
import random

import numpy as np
import pytest

from batchferry.llm import runs


def plain(words):
    """All runs, found by comparing the words at every lag."""
    n, found = len(words), []
    for q in range(1, n // 3 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(24, 3 * q):
                piece = words[i : j + q]
                if not any(piece[d:] == piece[:-d] for d in range(1, q)):
                    found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(rng):
    """Invented word sequences with few different words and planted repeats."""
    kinds = rng.choice([1, 2, 2, 3, 8])
    words = []
    while len(words) < rng.choice([0, 10, 60, 200, 500]):
        piece = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 5, 9, 17, 40]))]
        words += piece * rng.choice([1, 1, 2, 3, 5, 12])
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = 99
    return words


@pytest.mark.parametrize("seed", range(200))
def test_runs_equal_a_plain_search(seed):
    words = made_up(random.Random(seed))
    assert runs.runs_of(np.array(words, np.int64)) == plain(words)


def test_sequences_where_each_gram_repeats_within_the_period():
    # Thue-Morse words hold every gram many times but no run.
    morse = [i.bit_count() % 2 for i in range(2000)]
    assert runs.runs_of(np.array(morse)) == [] == plain(morse[:400])
    assert runs.runs_of(np.array(morse[:300] * 4)) == plain(morse[:300] * 4)


def test_long_texts_take_no_quadratic_time():
    assert runs.runs_of(np.zeros(1_000_000, np.int64)) == [(0, 1_000_000, 1)]
    period = np.random.default_rng(0).integers(0, 50, 100_000)
    assert runs.runs_of(np.tile(period, 4)) == [(0, 400_000, 100_000)]


def test_rows(spark):
    song = "la la la " * 20
    rows = [(1, f"It goes {song} and ends", 5), (2, None, 5), (3, "", 5), (None, song, 5), (1, f"It goes {song} and ends", 5), (4, "é b\tc " * 8, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {(r.doc_id, r.text): [tuple(x) for x in r.runs] for r in runs.periodic_runs(docs).collect()}
    assert found[(1, "It goes la and ends")] == [(2, 60, 1)] and found[(None, "la")] == [(0, 60, 1)] and found[(2, "")] == found[(3, "")] == []
    digests = runs.run_digests(docs).collect()
    assert len(digests) == len(rows)
    first = next(r for r in digests if r.doc_id == 1)
    assert first[1:6] == (1, 2, 60, 1, 60_000)
    assert first.runs_sha256 == hashlib.sha256(b"2,60,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"It goes la and ends").hexdigest()
    empty = next(r for r in digests if r.doc_id == 2)
    assert empty[1:6] == (0, None, None, None, None)
    assert runs.run_digests(docs.limit(0)).count() == 0


def test_the_strongest_run_is_the_first_of_equals():
    assert runs.strongest([(5, 30, 10), (9, 24, 8), (40, 60, 15)]) == (40, 60, 15)
    assert runs.strongest([(5, 30, 10), (9, 24, 8)]) == (5, 30, 10)
    assert runs.strongest([]) is None
