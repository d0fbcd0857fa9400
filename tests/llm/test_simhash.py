"""SimHash groups against comparing every pair of small made-up documents."""

import itertools
import random
from collections import defaultdict

import xxhash

from batchferry.llm import simhash
from batchferry.llm.components import components


def plain_fingerprint(text, shingle=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    n = len(words)
    parts = [b" ".join(words[i : i + shingle]) for i in range(n - shingle + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(values, linked):
    """Index of the first member of each value's group."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(values)), 2):
        if linked(values[i], values[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(values))]


def test_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    for i, j in itertools.combinations(range(64), 2):
        assert any(not m >> i & 1 and not m >> j & 1 for m in masks)


def test_links_join_what_lies_within_the_distance(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(30)] + [0, (1 << 64) - 1]
    for v in list(values):
        for _ in range(4):
            for _ in range(rng.randint(1, 3)):
                v ^= 1 << rng.randrange(64)
            values.append(v)
    values = sorted({simhash.signed(v) for v in values})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for distance in (0, 1, 2):
        links = simhash.fingerprint_links(prints, distance)
        found = {r.node: r.root for r in components(links).collect()}
        want = grouped(values, lambda a, b, d=distance: ((a ^ b) & (1 << 64) - 1).bit_count() <= d)
        assert [found.get(v, v) for v in values] == [values[i] for i in want]


def test_long_chain_is_one_component(spark):
    nodes = list(range(-150, 150))
    random.Random(1).shuffle(nodes)
    links = spark.createDataFrame(list(itertools.pairwise(nodes)) + [(500, 501), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {n: -150 for n in nodes if n != -150} | {501: 500}


def test_groups_of_documents(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 2, 3, 80, 400]))) for _ in range(40)]
    texts += [t.upper() for t in texts[:5]] + [t.replace(" ", " \n\t", 3) + " end" for t in texts[5:20]]
    texts += [None, "", "  \n", "É a", "é a", "many words " * 50_000]
    rows = list(enumerate(texts, 10)) + [(None, texts[0]), (10, texts[0])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicates(docs).collect()
    prints = [plain_fingerprint(t) for _, t in rows]
    groups = grouped(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    least = defaultdict(lambda: 10**9)
    for g, (i, _) in zip(groups, rows, strict=True):
        least[g] = min(least[g], i if i is not None else 10**9)
    want = sorted((i or -1, simhash.signed(p), least[g]) for (i, _), p, g in zip(rows, prints, groups, strict=True))
    assert sorted((r.doc_id or -1, r.fingerprint, r.component_id) for r in got) == want
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(None) == 1 and sorted(i for i in ids if i is not None) == sorted(set(least.values()))


def test_unlike_texts_with_one_id_stay(spark):
    rng = random.Random(5)
    one, other = (" ".join(f"w{rng.randrange(900)}" for _ in range(80)) for _ in range(2))
    rows = [(1, one), (1, other), (1, one), (2, one.upper()), (3, other)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted([(1, one), (1, other)])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0 and simhash.one_of_each(docs).count() == 0
