"""Token counts of made-up flat files, with boundaries at every place of a block."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from batchferry.llm import tokens


@pytest.mark.parametrize("width", [2, 4])
def test_counts_of_flat_files(spark, tmp_path, width):
    rng, want = random.Random(width), []
    for name in ("a", "b", "c", "d", "e"):
        lengths = {"a": [0, 0, 5], "b": [], "c": [1000], "d": [rng.choice([0, 1, 2, 7, 40]) for _ in range(300)], "e": [3, 2]}[name]
        ids, start = [], 0
        for n, length in enumerate(lengths):
            ended = not (name == "e" and n == 1)
            ids += [rng.randrange(9) for _ in range(length)] + [9] * ended
            want.append((name, n, start, length, ended))
            start += length + 1
        (tmp_path / name).write_bytes(np.array(ids, f"<u{width}").tobytes())
    files = tokens.token_files(spark, str(tmp_path))
    got = tokens.document_tokens(files.union(files), str(tmp_path), 9, width, block_bytes=16).collect()
    assert sorted((r.path[-1], *r[1:]) for r in got) == want


def test_broken_and_missing_files(spark, tmp_path):
    assert tokens.document_tokens(tokens.token_files(spark, str(tmp_path)), str(tmp_path), 9).count() == 0
    (tmp_path / "odd").write_bytes(b"abc")
    with pytest.raises(Exception, match="whole number of tokens"):
        tokens.document_tokens(tokens.token_files(spark, str(tmp_path)), str(tmp_path), 9).count()


def test_counts_equal_those_of_the_tokenizer(spark, tmp_path):
    rows = [(n, "It's a test, n° 12 " * n) for n in range(60)] + [(3, "same id, other text"), (100, None), (101, ""), (102, "naïve 東京\n\n  x"), (103, "long " * 50_000), (None, "no id")]
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, path string").repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    expected = [(i, len(plain.encode_ordinary(text or ""))) for i, text in rows]
    assert sorted(map(tuple, tokens.count_tokens(spark, str(tmp_path)).collect()), key=repr) == sorted(expected, key=repr)
