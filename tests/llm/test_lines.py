"""Line removal against a plain loop over small made-up documents."""

import hashlib
import random
from collections import defaultdict

import pytest

from batchferry.llm import lines

BLANKS = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(rows, min_documents, keep_first):
    where = defaultdict(set)
    split = {(i, t): (t or "").split("\n") for i, t in rows}
    for doc, own in split.items():
        for pos, line in enumerate(own):
            where[key(line)].add((doc[0] is not None, doc[0] or 0, doc, pos))
    out = {}
    for doc, own in split.items():
        stays = []
        for pos, line in enumerate(own):
            places = where[key(line)]
            first = min(places, key=lambda p: p[:2] + (p[3],))
            if not key(line) or len({p[2] for p in places}) < min_documents or keep_first and (first[2], first[3]) == (doc, pos):
                stays.append(line)
        out[doc] = (len(own), len(own) - len(stays), hashlib.sha256("\n".join(stays).encode()).hexdigest())
    return out


@pytest.mark.parametrize("keep_first", [False, True])
def test_same_as_a_loop(spark, keep_first):
    rng = random.Random(3)
    pool = ["Shared Line", " shared line\t", "ÉCOLE", "école", "", "  ", "x", "X", "a ", "A"] + [f"own {i}" for i in range(60)]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.choice([1, 3, 20, 200])))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (None, "x\nshared line"), (103, "x\r\nown 1\n"), (1, "x")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows + rows[:2]], "doc_id long, text string, pos int")
    out = lines.with_kept_lines(docs, lines.line_bitmaps(docs, min_documents=3, keep_first=keep_first))
    assert out.columns == ["doc_id", "text", "pos", "n_lines", "n_dropped"]
    want, got = expected(rows, 3, keep_first), out.collect()
    assert len(got) == len(rows) + 2
    left = defaultdict(list)
    for r in got:
        left[r.doc_id].append((r.n_lines, r.n_dropped, hashlib.sha256((r.text or "").encode()).hexdigest()))
    for i, t in rows:
        assert want[i, t] in left[i], (i, t)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lines.with_kept_lines(docs, lines.line_bitmaps(docs)).count() == 0
