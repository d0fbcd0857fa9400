"""Packing documents into training sequences that need no padding.

A document's token ids, with a mark at its end, are cut into pieces whose lengths
are powers of two: as many of the longest length as fit, then those of the binary
digits of the rest.  Every piece is a sequence of its own, so that none crosses
documents, and sequences of equal length are put in one bucket, from which
batches are drawn.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchferry.llm.common import as_bytes, table
from batchferry.session import work_dir
from batchferry.sources.store import open_location

LONGEST, END = 2048, 1
#: Bytes of text that are tokenized together, and words whose ids a Python worker remembers.
CHUNK_BYTES, MAX_WORDS = 1 << 22, 1_000_000
#: Bits of a sequence's number for its place in a task's bucket, and for the task.
PLACE_BITS, TASK_BITS = 32, 27


class WordIds:
    """Token ids of whole texts, looked up word by word.

    For tokenizers that drop white space, so that a text's ids are those of its
    words in a row.  Words already seen are not tokenized again."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.places: dict[bytes, int] = {}
        self.ends, self.ids = np.zeros(1, np.int64), np.empty(0, np.uint32)

    def learn(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode([w.decode("utf-8", "replace") for w in words], is_pretokenized=True, add_special_tokens=False)
        lengths = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words)), strict=True))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, np.array(found.ids, np.uint32)))

    def forget(self, words: list[bytes]) -> None:
        """Drops the words that were learnt last."""
        for word in words:
            del self.places[word]
        self.ends = self.ends[: len(self.places) + 1]
        self.ids = self.ids[: self.ends[-1]]

    def of(self, texts: list[bytes], end: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, `end` after each, and where each text's begin and end."""
        words = [t.split() for t in texts]
        flat_words = list(chain.from_iterable(words))
        places = np.fromiter(map(self.places.get, flat_words, repeat(-1)), np.int64, len(flat_words))
        missing = np.flatnonzero(places < 0)
        unknown = [flat_words[i] for i in missing.tolist()]
        new = list(dict.fromkeys(unknown))
        if new:
            self.learn(new)
            places[missing] = [self.places[w] for w in unknown]
        first, lengths = self.ends[places], self.ends[places + 1] - self.ends[places]
        n_words = np.array([len(own) for own in words])
        before = np.append(0, np.cumsum(lengths))
        ends = before[np.cumsum(n_words)]
        flat = self.ids[np.repeat(first - before[:-1], lengths) + np.arange(before[-1])]
        if len(self.places) > MAX_WORDS:
            self.forget(new)
        return np.insert(flat, ends, end), np.append(0, ends + np.arange(1, len(texts) + 1))


#: The last tokenizer that this Python worker used; it serves the next tasks too.
_latest: dict[str, WordIds] = {}


def word_ids(model: str) -> WordIds:
    if model not in _latest:
        _latest.clear()
        _latest[model] = WordIds(model)
    return _latest[model]


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, longest first, that add up to n; only `longest` repeats."""
    whole, rest = divmod(n, longest)
    return [longest] * whole + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in groups of about CHUNK_BYTES, each with its first row."""
    first, group, size = 0, [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1])
        if size >= CHUNK_BYTES:
            yield first, group
            first, group, size = first + len(group), [], 0
    if group:
        yield first, group


def sequences(docs: DataFrame, model: str, longest: int = LONGEST, end: int = END) -> DataFrame:
    """The sequences of all rows of docs (doc_id, text): doc_id, start (ids of the
    document before it), length, ids (little-endian, 32 bits each), doc_tokens
    (ids of the document) and sequence_id, which grows with the length.

    model is the JSON of a tokenizer that drops white space.  A null or empty
    text is the end mark alone; repeated rows each have their sequences; other
    columns are left out.  longest is a power of two.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id"]
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, placed = word_ids(sent.value), TaskContext.get().partitionId(), {}
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, texts in chunks(batch.column("text")):
                ids, bounds = tokenizer.of(texts, end)
                rows = []
                for doc_id, low, high in zip(doc_ids[first : first + len(texts)], bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    start = low
                    for length in piece_lengths(high - low, longest):
                        place = placed[length] = placed.get(length, -1) + 1
                        number = (length.bit_length() - 1 << TASK_BITS | task) << PLACE_BITS | place
                        rows.append((doc_id, start - low, length, ids[start : start + length].astype("<u4").tobytes(), high - low, number))
                        start += length
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), as_bytes("text").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, start long, length int, ids binary, doc_tokens long, sequence_id long")


def in_buckets(found: DataFrame, folder: str) -> DataFrame:
    """Writes sequences to a new folder with one bucket (length=...) for each
    length, and returns them as read from there."""
    found.write.option("compression", "zstd").partitionBy("length").parquet(folder)
    return found.sparkSession.read.schema(found.schema).parquet(folder)


def tokenizer_json(path: str) -> str:
    store, place = open_location(path)
    with store.open_input_stream(place) as file:
        return file.read().decode()


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in the buckets: where each begins, its length and
    checksum, and the sequence that holds it, always from offset 0."""
    model = tokenizer_json(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    found = in_buckets(sequences(table(spark, data_dir, "documents"), model), work_dir(spark, "packed"))
    return found.select("doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
