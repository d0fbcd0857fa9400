"""Greedy string tiling against a plain search for the longest unmarked match."""

import random
import time

from batchferry.llm import decontaminate as d


def plain_cover(doc, item, least=d.MIN_MATCH):
    """Words of item covered by tiles, by looking for the longest match anew each time."""
    a, b, total = [True] * len(doc), [True] * len(item), 0
    while True:
        best = (0, 0, 0)
        for j in range(len(item)):
            for i in range(len(doc)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and a[i + n] and b[j + n] and doc[i + n] == item[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return total
        a[i : i + n], b[j : j + n] = [False] * n, [False] * n
        total += n


def test_same_coverage_as_a_plain_search():
    rng = random.Random(4)
    for _ in range(150):
        item = [rng.choice("abcdefgh") for _ in range(rng.randint(5, 25))]
        cuts = sorted(rng.sample(range(len(item) + 1), 2))
        parts = [item[: cuts[0]], item[cuts[0] : cuts[1]], item[cuts[1] :], ["x", "y"], [rng.choice("abcdefgh") for _ in range(9)]]
        rng.shuffle(parts)
        doc = [w for p in parts for w in p]
        block = d.Block()
        block.add(7, item)
        found = d.leaks(" ".join(doc).encode(), block, block.filled(), 0.0)
        share = found[0][1] if found else 0
        assert round(share * len(item)) == plain_cover(doc, item)


def test_endlessly_repeated_words_are_tiled_in_linear_time():
    block = d.Block()
    block.add(1, ["a"] * 1000)
    block.add(2, (["a"] * 7 + ["b"] * 9) * 60)
    text = b"a " * 100_000
    started = time.process_time()
    assert d.leaks(text, block, block.filled(), 0.4) == [(0, 1.0, [(0, 0, 1000)]), (1, 7 / 16, [(7 * k, 16 * k, 7) for k in range(60)])]
    assert time.process_time() - started < 20


def test_leaks_and_clean_documents(spark):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(500)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, text(30)) for i in range(20)] + [(50, None), (51, ""), (52, "two words"), (None, text(20))]
    first, last = items[3][1].split()[:15], items[3][1].split()[15:]
    rows = [(i, text(200)) for i in range(30)]
    rows += [(100, f"{text(40)}\n{items[2][1].upper()}! {text(40)}"), (101, " ".join([text(9), *last, text(5), *first])), (102, items[4][1] + " " + items[5][1]), (102, items[4][1] + " " + items[5][1])]
    rows += [(103, None), (104, ""), (105, text(200_000)), (None, items[6][1]), (106, " ".join(items[7][1].split()[:9])), (107, items[-1][1])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items + items[:4], "item_id long, text string")
    want = sorted([(100, 2), (101, 3), (102, 4), (102, 4), (102, 5), (102, 5), (-1, 6), (107, -1)])
    ids = lambda found: sorted((-1 if r.doc_id is None else r.doc_id, -1 if r.item_id is None else r.item_id) for r in found.collect())
    assert ids(d.leaked_items(docs, benchmark)) == want
    assert ids(d.leaked_items(docs, benchmark, block_words=60)) == want
    clean = d.without_leaks(docs, benchmark, block_words=200)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [*range(30), 103, 104, 105, 106]


def test_short_and_unspaced_items():
    block = d.Block()
    for item_id, text in enumerate(["Two words", "水は何度で沸騰しますか。百度です。", "天", "", "one two three four five"]):
        block.add(item_id, d.words_of(text.lower()))
    found = lambda text: sorted((i, share) for i, share, _ in d.leaks(text.encode(), block, block.filled(), 0.5))
    assert found("in two words, or two words") == found("two words") == [(0, 1.0)]
    assert found("問題：水は何度で沸騰しますか。百度です。以上") == [(1, 1.0)]
    assert found("晴天") == [(2, 1.0)]
    assert found("two other words") == found("one two three four") == found("") == []


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert d.leaked_items(docs, none).count() == 0 and d.without_leaks(docs, none).count() == 1
    assert d.leaked_items(docs.limit(0), none.union(spark.createDataFrame([(1, "a b c d e f")], none.schema))).count() == 0
