"""Packed sequences give back every document's token ids, each once."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from batchferry.llm import packing


@pytest.fixture(scope="module")
def model():
    return packing.tokenizer_json(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def expected_ids(model, texts):
    tokenizer = Tokenizer.from_str(model)
    return [[*e.ids, 1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_pieces_are_powers_of_two():
    assert packing.piece_lengths(2 * 2048 + 11) == [2048, 2048, 8, 2, 1]
    assert packing.piece_lengths(1) == [1] and packing.piece_lengths(0) == []
    assert all(sum(packing.piece_lengths(n, 16)) == n for n in range(100))


def test_sequences_give_back_the_documents(spark, tmp_path, model):
    texts = ["It's 42 o'clock.", None, "", " \n\t ", "Grüße, 漢字   é ́ <|endoftext|> x", "word " * 5000, "y" * 30_000, "It's 42 o'clock."]
    docs = spark.createDataFrame([(i if i < 7 else 0, t, -1) for i, t in enumerate(texts)] + [(None, "no id", -1)], "doc_id long, text string, length int")
    found = packing.in_buckets(packing.sequences(docs, model), f"{tmp_path}/buckets")
    rows = found.collect()
    assert {int(p.name.removeprefix("length=")) for p in tmp_path.glob("buckets/length=*")} == {r.length for r in rows}
    assert len({r.sequence_id for r in rows}) == len(rows)
    by_number = [r.length for r in sorted(rows, key=lambda r: r.sequence_id)]
    assert by_number == sorted(by_number) and by_number[-1] == 2048
    ids = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.start, r.sequence_id)):
        piece = np.frombuffer(r.ids, "<u4").tolist()
        assert len(piece) == r.length and r.length & (r.length - 1) == 0
        ids[r.doc_id].append((r.start, piece, r.doc_tokens))
    for doc_id, whole in zip([*range(7), None], expected_ids(model, [*texts[:7], "no id"]), strict=True):
        # The first text stands there twice.
        own = ids[doc_id][::2] if doc_id == 0 else ids[doc_id]
        assert [i for _, piece, _ in own for i in piece] == whole
        assert {n for *_, n in own} == {len(whole)}
    assert packing.sequences(docs.limit(0), model).count() == 0


def test_forgotten_words_are_tokenized_again(monkeypatch, model):
    monkeypatch.setattr(packing, "MAX_WORDS", 3)
    ids = packing.WordIds(model)
    for text in ("one two", "three four five", "one five six", "six"):
        flat, bounds = ids.of([text.encode(), b""], 1)
        assert flat.tolist() == [*expected_ids(model, [text])[0], 1] and bounds[-1] == len(flat)
        assert len(ids.places) <= 3


def test_all_documents(spark, sf001, model):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    whole = {d.doc_id: np.array(ids, "<u4") for d, ids in zip(docs, expected_ids(model, [d.text for d in docs]), strict=True)}
    seen = dict.fromkeys(whole, 0)
    for r in packing.pack_documents(spark, sf001).collect():
        assert r.ids_crc32 == zlib.crc32(whole[r.doc_id][r.start : r.start + r.length].tobytes())
        assert r.doc_tokens == len(whole[r.doc_id]) and r.offset == 0
        seen[r.doc_id] += r.length
    assert seen == {d: len(ids) for d, ids in whole.items()}
