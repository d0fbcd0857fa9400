"""Ranked lexical search with a tree of documents, for a set of queries.

Documents are reduced to the terms that occur in the queries, the most frequent
ones first.  Those that begin alike then share a path of a prefix tree, whose
nodes keep the largest count of every term and the smallest length factor below
them.  No document below a node can score higher than these two would give, so a
depth-first search for each query leaves out every subtree that can't reach the
best documents found so far.

Each task builds trees of a bounded number of its documents and searches them
for all queries of a block; only the best of every task go on.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchferry.llm.common import as_bytes, map_batches, stored, table

TOP = 10
#: Different terms in one block of queries, documents in one tree and in one of its leaves.
BLOCK_TERMS, TREE_DOCUMENTS, LEAF = 4096, 4096, 64
#: ASCII letters and digits and all other characters make terms; A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
NO_ID = (1 << 63) - 1


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


@dataclass
class Queries:
    """Queries by number with their ids and their terms' numbers and repeats."""

    ids: list[int | None] = field(default_factory=list)
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    terms: list[dict[int, int]] = field(default_factory=list)

    def add(self, item_id: int | None, text: str | None) -> None:
        counts = Counter(terms_of((text or "").encode()))
        self.ids.append(item_id)
        self.terms.append({self.vocabulary.setdefault(t, len(self.vocabulary)): n for t, n in counts.items()})


def blocks_of(items: DataFrame, block_terms: int) -> Iterator[Queries]:
    """The distinct rows of items (item_id, text) in blocks of about block_terms terms."""
    block = Queries()
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct().orderBy("item_id", "text")
    for item_id, text in rows.toLocalIterator():
        block.add(item_id, text)
        if len(block.vocabulary) >= block_terms:
            yield block
            block = Queries()
    if block.ids:
        yield block


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms with repeats), and the numbers and counts of the terms in
    the vocabulary, for every row of docs that has terms."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        number, rows = sent.value.get, []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            if words := terms_of(text.as_py()):
                found = Counter(map(number, words))
                found.pop(None, None)
                rows.append((doc_id, len(words), list(found), list(found.values())))
        if not rows:
            return None
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), as_bytes("text").alias("text"))
    return map_batches(rows, count, "doc_id long, n long, terms array<int>, counts array<int>")


@dataclass
class Search:
    """What the trees need to know of all documents: how many there are, their
    terms, each term's weight and its rank by frequency."""

    queries: Queries
    documents: int
    words: int
    weight: np.ndarray
    rank: np.ndarray

    def factor(self, n: int) -> int:
        """How a document's length counts, 100 for an average one."""
        return 25 + 75 * n * self.documents // self.words


def search_of(queries: Queries, vectors: DataFrame) -> Search:
    """Counts documents and terms, each vocabulary term once for every document that has it."""
    documents, words = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = np.zeros(len(queries.vocabulary), np.int64)
    # One row for each term of the block at most.
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found[term] = n
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in found.tolist()]
    rank = np.empty(len(found), np.int64)
    rank[np.argsort(-found, kind="stable")] = np.arange(len(found))
    return Search(queries, documents, words, np.array(weight, np.int64), rank)


class Tree:
    """Documents under shared paths of their most frequent terms.

    A node is a stretch [low, high) of the sorted documents.  peaks holds the
    largest count of each term there, factors the smallest length factor."""

    def __init__(self, rows: list[tuple[int | None, int, list[int], list[int]]], search: Search):
        paths = [np.sort(search.rank[r[2]]).astype(">u2").tobytes() for r in rows]
        order = sorted(range(len(rows)), key=paths.__getitem__)
        self.paths = [paths[i] for i in order]
        self.ids = [NO_ID if rows[i][0] is None else rows[i][0] for i in order]
        self.factor = np.array([search.factor(rows[i][1]) for i in order], np.int64)
        self.counts = np.zeros((len(rows), len(search.rank)), np.int32)
        for at, i in enumerate(order):
            self.counts[at, rows[i][2]] = rows[i][3]
        self.nodes: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self.grow(0, len(rows), 0)
        self.peaks = np.array([self.counts[a:b].max(axis=0) for a, b in self.nodes])
        self.factors = np.array([self.factor[a:b].min() for a, b in self.nodes])
        self.first_id = [min(self.ids[a:b]) for a, b in self.nodes]

    def grow(self, low: int, high: int, depth: int) -> int:
        """Adds the node of documents that share `depth` bytes of their paths.
        Small branches side by side share a leaf."""
        number = len(self.nodes)
        self.nodes.append((low, high))
        self.children.append([])
        if high - low <= LEAF:
            return number
        while (step := self.paths[low][depth : depth + 2]) == self.paths[high - 1][depth : depth + 2] and step:
            depth += 2
        if not step and self.paths[high - 1] == self.paths[low]:
            # All alike: they are only cut up.
            cuts = [*range(low, high, LEAF), high]
            self.children[number] = [self.grow(a, b, depth) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            return number
        start, at = low, low
        while at < high:
            end, step = at + 1, self.paths[at][depth : depth + 2]
            while end < high and self.paths[end][depth : depth + 2] == step:
                end += 1
            if end - start > LEAF and at > start:
                self.children[number].append(self.grow(start, at, depth))
                start = at
            if end - start > LEAF:
                self.children[number].append(self.grow(start, end, depth + 2 if step else depth))
                start = end
            at = end
        if start < high:
            self.children[number].append(self.grow(start, high, depth))
        return number


def scores(counts: np.ndarray, factor: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Of rows with the given counts of a query's terms; larger counts and smaller
    factors never score less."""
    held = counts.astype(np.int64)
    return ((1_000_000_000 * held) // (1000 * held + 8 * factor[:, None])) @ weight


def offer(best: list[tuple[int, int]], score: int, doc_id: int, top: int) -> None:
    """Keeps the `top` best (score, -doc_id) in a heap."""
    if len(best) < top:
        heapq.heappush(best, (score, -doc_id))
    elif (score, -doc_id) > best[0]:
        heapq.heapreplace(best, (score, -doc_id))


def search_tree(tree: Tree, terms: np.ndarray, weight: np.ndarray, best: list[tuple[int, int]], top: int) -> None:
    """Adds the tree's documents to the best of one query, depth first, the most
    promising branch of a node before the others."""
    bound = scores(tree.peaks[:, terms], tree.factors, weight).tolist()
    stack = [0]
    while stack:
        node = stack.pop()
        if not bound[node] or (len(best) == top and (bound[node], -tree.first_id[node]) < best[0]):
            continue
        if below := tree.children[node]:
            stack += sorted(below, key=bound.__getitem__)
            continue
        low, high = tree.nodes[node]
        found = scores(tree.counts[low:high, terms], tree.factor[low:high], weight)
        least = best[0][0] if len(best) == top else 1
        for i in np.flatnonzero(found >= max(least, 1)).tolist():
            offer(best, int(found[i]), tree.ids[low + i], top)


def best_documents(vectors: DataFrame, search: Search, top: int) -> DataFrame:
    """query (its number), doc_id and score of the best documents of every task."""
    sent = vectors.sparkSession.sparkContext.broadcast(search)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        queries = [np.array(list(q), np.int64) for q in own.queries.terms]
        weights = [own.weight[q] * np.array(list(n.values()), np.int64) for q, n in zip(queries, own.queries.terms, strict=True)]
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for first in range(0, batch.num_rows, TREE_DOCUMENTS):
                part = batch.slice(first, TREE_DOCUMENTS)
                tree = Tree(list(zip(*(part.column(c).to_pylist() for c in ("doc_id", "n", "terms", "counts")), strict=True)), own)
                for number, (terms, weight) in enumerate(zip(queries, weights, strict=True)):
                    if len(terms):
                        search_tree(tree, terms, weight, best[number], top)
        rows = [(number, None if -i == NO_ID else -i, score) for number, found in enumerate(best) for score, i in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["query", "doc_id", "score"])

    return vectors.mapInArrow(run, "query long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The `top` best documents (doc_id, text) for each query (item_id, text):
    item_id, rank (from 1), doc_id and score, equal scores by ascending doc_id.

    The score is a BM25 in whole numbers.  A null or empty text has no terms: as
    a document it is never found and doesn't count, as a query it finds nothing.
    Repeated documents are ranked each on its own, those without an id after
    equals that have one; repeated queries count once, and texts that share an
    item_id are queries of their own.  Other columns are left out.
    """
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = (F.desc("score"), F.asc_nulls_last("doc_id"))
    for block in blocks_of(items, block_terms):
        vectors = stored(term_vectors(docs, block.vocabulary), "terms")
        found = best_documents(vectors, search_of(block, vectors), top).withColumn("part", F.spark_partition_id() % 1000)
        # First among some tasks each, so that many tasks' results never meet in one.
        for keys in (["query", "part"], ["query"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
        names = docs.sparkSession.createDataFrame(list(enumerate(block.ids)), "query long, item_id long")
        result = result.unionByName(stored(found.join(names, "query").select("item_id", "rank", "doc_id", "score"), "ranked"))
    return result


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
