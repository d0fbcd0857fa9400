"""Finding benchmark items inside documents by greedy string tiling.

Documents and items are sequences of lower-cased words; in scripts that don't
put spaces between words, each character is one.  A rolling hash over
MIN_MATCH words finds the places they share.  There the longest matches are
marked, then ever shorter ones, none overlapping another in the document or the
item; running Karp-Rabin hashes find the matches of a length in linear time, so
texts that repeat a few words endlessly are no harder than others.  An item
counts as leaked if these tiles cover enough of it, in whatever order its parts
stand.  An item of fewer words leaks only as a whole.

The benchmark is the query set: it is indexed in blocks of bounded size, and
every block is compared with all documents in one scan without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchferry.llm.common import as_bytes, map_batches, table

#: Tiles have at least so many words, or all words of a shorter item.
MIN_MATCH = 5
#: An item leaked if tiles cover this share of its words.
COVERAGE = 0.5
#: Words of the benchmark in one block.
BLOCK_WORDS = 1_000_000

SLOTS = 1 << 22
FACTORS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(MIN_MATCH)], np.uint64)
#: Of the running hash over matches.
BASE = np.uint64(0xD1342543DE82EF95)
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
find_words = re.compile(r"\w+").findall

Tile = tuple[int, int, int]


def words_of(text: str) -> list[str]:
    return find_words(UNSPACED.sub(r" \g<0> ", text))


@dataclass
class Block:
    """Items by number with their ids and words; where each run of MIN_MATCH
    words, or a whole shorter item, stands; and how long these runs are."""

    ids: list[int | None] = field(default_factory=list)
    words: list[np.ndarray] = field(default_factory=list)
    vocabulary: dict[str, int] = field(default_factory=dict)
    seeds: dict[tuple[int, ...], list[tuple[int, int]]] = field(default_factory=dict)
    sizes: set[int] = field(default_factory=set)

    def add(self, item_id: int | None, words: list[str]) -> None:
        codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
        if size := min(len(codes), MIN_MATCH):
            self.sizes.add(size)
            for k in range(len(codes) - size + 1):
                self.seeds.setdefault(tuple(codes[k : k + size]), []).append((len(self.ids), k))
        self.ids.append(item_id)
        self.words.append(np.array(codes, np.uint64))

    def filled(self) -> np.ndarray:
        """Which values of the rolling hash occur at all."""
        found = np.zeros(SLOTS, bool)
        if self.seeds:
            codes = np.array([s + (0,) * (MIN_MATCH - len(s)) for s in self.seeds], np.uint64)
            found[sum(codes[:, k] * FACTORS[k] for k in range(MIN_MATCH)) >> np.uint64(42)] = True
        return found


def blocks_of(items: Iterable[tuple[int | None, str | None]], block_words: int = BLOCK_WORDS) -> Iterator[Block]:
    block = Block()
    for item_id, text in items:
        block.add(item_id, words_of((text or "").lower()))
        if len(block.seeds) >= block_words:
            yield block
            block = Block()
    if block.ids:
        yield block


class Matcher:
    """An item's words followed by the parts of a document that may match them,
    with a running hash over both.  Marked words match no more."""

    def __init__(self, item: np.ndarray, document: np.ndarray, parts: np.ndarray):
        self.split = len(item)
        self.codes = np.concatenate((item, document[parts]))
        # Words side by side differ by 1; the item and the document never touch.
        self.places = np.concatenate((np.arange(-len(item) - 1, -1), parts))
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(len(self.codes), BASE)))
        mixed = (self.codes + np.uint64(1)) * FACTORS[1]
        mixed = (mixed ^ mixed >> np.uint64(31)) * FACTORS[2]
        self.sums = np.append(np.uint64(0), np.cumsum(mixed * self.powers[:-1]))
        self.marked = np.zeros(len(self.codes), bool)

    def matches(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where n unmarked words begin, in the item and in the document, and
        their hashes, for those that occur on both sides."""
        last = len(self.codes) - n + 1
        taken = np.append(0, np.cumsum(self.marked))
        first = np.flatnonzero((self.places[n - 1 :] - self.places[:last] == n - 1) & (taken[n:] == taken[:last]))
        hashes = (self.sums[first + n] - self.sums[first]) * self.powers[len(self.codes) - first]
        inside = first < self.split
        own, other = hashes[inside], hashes[~inside]
        both, also = np.isin(own, other), np.isin(other, own)
        return first[inside][both], own[both], first[~inside][also], other[also]

    def longest(self, least: int, most: int) -> int:
        """Length of the longest match, `least` - 1 if none is that long."""
        low, high = least - 1, most
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(self.matches(middle)[0]) else (low, middle - 1)
        return low

    def mark(self, n: int) -> list[Tile]:
        """Marks matches of n words, the longest there are: each place in the item,
        from the first, with the first free one in the document."""
        in_item, own, in_document, other = self.matches(n)
        waiting, tiles = defaultdict(deque), []
        for d, h in zip(in_document.tolist(), other.tolist(), strict=True):
            waiting[h].append(d)
        for t, h in zip(in_item.tolist(), own.tolist(), strict=True):
            if self.marked[t] or self.marked[t + n - 1]:
                continue
            while waiting[h]:
                d = waiting[h].popleft()
                # Tiles of one length overlap a place at its ends, if at all.
                if not (self.marked[d] or self.marked[d + n - 1]) and np.array_equal(self.codes[t : t + n], self.codes[d : d + n]):
                    self.marked[t : t + n] = self.marked[d : d + n] = True
                    tiles.append((int(self.places[d]), t, n))
                    break
        return tiles


def tiles_of(document: np.ndarray, item: np.ndarray, shared: np.ndarray, least: int = MIN_MATCH) -> list[Tile]:
    """Greedy tiling of two sequences of words, given the places in the document
    where `least` words agree: (place in the document, in the item, words)."""
    covered = np.zeros(len(document) + 1, np.int64)
    np.add.at(covered, shared, 1)
    np.add.at(covered, shared + least, -1)
    matcher, tiles, most = Matcher(item, document, np.flatnonzero(np.cumsum(covered[:-1]))), [], len(item)
    while (n := matcher.longest(least, most)) >= least:
        tiles += matcher.mark(n)
        most = n - 1
    return tiles


def leaks(text: bytes, block: Block, filled: np.ndarray, coverage: float) -> list[tuple[int, float, list[Tile]]]:
    """Items of the block that the text covers: number, share of words, tiles."""
    code = block.vocabulary.get
    codes = [code(w, 0) for w in words_of(text.decode("utf-8", "replace").lower())]
    array = np.array(codes, np.uint64)
    # For each item its own places that also occur in the text, and by the words there the text's.
    in_items: dict[int, list[int]] = defaultdict(list)
    in_text: dict[int, dict[tuple[int, ...], list[int]]] = defaultdict(dict)
    for size in block.sizes:
        n = len(codes) - size + 1
        if n < 1:
            continue
        hashed = sum(array[k : k + n] * FACTORS[k] for k in range(size)) >> np.uint64(42)
        places = defaultdict(list)
        for d in np.flatnonzero(filled[hashed]).tolist():
            places[tuple(codes[d : d + size])].append(d)
        for words, found_at in places.items():
            for item, t in block.seeds.get(words, ()):
                in_items[item].append(t)
                in_text[item][words] = found_at
    found = []
    for item, places in in_items.items():
        length = len(block.words[item])
        size = min(MIN_MATCH, length)
        # A tile can't cover words outside the places.
        if len({t + k for t in places for k in range(size)}) >= coverage * length:
            tiles = tiles_of(array, block.words[item], np.concatenate(list(in_text[item].values())), size)
            share = sum(t[2] for t in tiles) / length
            if share >= coverage:
                found.append((item, share, tiles))
    return found


def benchmark_blocks(benchmark: DataFrame, block_words: int) -> Iterator[Block]:
    rows = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    return blocks_of(((r[0], r[1]) for r in rows.toLocalIterator()), block_words)


def leaked_items(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row for each document (doc_id, text) and benchmark item (item_id,
    text) that it covers: doc_id, item_id, coverage and tiles (first word in the
    document, in the item, words).  Null texts have no words, and items without
    words match nothing; repeated documents have a row each."""
    schema = "doc_id long, item_id long, coverage double, tiles array<struct<doc_word: int, item_word: int, n_words: int>>"
    kind = pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("n_words", pa.int32())]))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), as_bytes("text").alias("text"))
    result = docs.sparkSession.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark, block_words):
        sent = docs.sparkSession.sparkContext.broadcast((block, np.packbits(block.filled())))

        def search(batch: pa.RecordBatch, sent=sent) -> pa.RecordBatch:
            own, bits = sent.value
            filled, found = np.unpackbits(bits).view(bool), []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found += [(doc_id, own.ids[i], share, [dict(zip(("doc_word", "item_word", "n_words"), t, strict=True)) for t in tiles]) for i, share, tiles in leaks(text, own, filled, coverage)]
            columns = list(zip(*found, strict=True)) or [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64(), kind), strict=True)], ["doc_id", "item_id", "coverage", "tiles"])

        result = result.unionByName(map_batches(rows, search, schema))
    return result


def free_of(sent: Broadcast, coverage: float):
    """A function that tells whether a text covers no item of a block."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        own, bits = sent.value
        filled = np.unpackbits(bits).view(bool)
        return pd.Series([not leaks(t, own, filled, coverage) for t in texts], dtype=bool)

    return clean


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """docs without the rows whose text covers any benchmark item."""
    for block in benchmark_blocks(benchmark, block_words):
        docs = docs.where(free_of(docs.sparkSession.sparkContext.broadcast((block, np.packbits(block.filled()))), coverage)(as_bytes("text")))
    return docs


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
