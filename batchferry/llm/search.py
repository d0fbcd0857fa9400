"""Exact search for the vectors with the largest inner products.

Vectors are cut into blocks of neighbouring rows, each with the maximum and
minimum of every dimension.  From these a query gets an upper bound for every
block: the sum of the best that each dimension can add.  Blocks are scored in
the order of their bounds until one falls below the query's k-th best score.

The queries are sent to the tasks in blocks of bounded size, and each block is
compared with all vectors in one scan; only its best k of each task are shuffled.
A block's results are stored before the next one is sent, so driver and executors
hold one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchferry.llm.common import table
from batchferry.session import work_dir

#: Rows of a block of vectors, and queries sent at once.
BLOCK, QUERIES = 512, 8192
#: Up to here, sums of whole numbers are exact as doubles.
EXACT = 1 << 53


class Best:
    """The k best of each query so far: scores descending, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, k: int):
        self.queries, self.own, self.k = queries, own, k
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in own]

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in more vectors, whole numbers of the queries' dimension."""
        starts = np.arange(0, len(ids), BLOCK)
        high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
        largest = max((int(np.abs(x).max(initial=0)) for x in (self.queries, vectors)), default=0)
        kind = np.float64 if largest**2 * max(1, vectors.shape[1]) < EXACT else np.int64
        vectors, queries, high, low = (x.astype(kind) for x in (vectors, self.queries, high, low))
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        for q, order in enumerate(np.argsort(-bounds, axis=1)):
            scores, names = self.found[q]
            for block in order:
                if len(scores) == self.k and bounds[q, block] < scores[-1]:
                    break
                part = slice(starts[block], starts[block] + BLOCK)
                new, new_names = vectors[part] @ queries[q], ids[part]
                keep = new_names != self.own[q]
                if len(scores) == self.k:
                    keep &= new >= scores[-1]
                if keep.any():
                    scores, names = np.concatenate((scores, new[keep].astype(np.int64))), np.concatenate((names, new_names[keep]))
                    best = np.lexsort((names, -scores))[: self.k]
                    scores, names = scores[best], names[best]
            self.found[q] = scores, names


def usable(vector: str) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each row of vectors (vec_id, embedding) where is_query holds, the k
    rows with the largest inner products: query_id, rank, vec_id, score.

    Components count as floor(scale * x), so scores are exact (they must fit a
    long).  A query isn't compared with rows of its own id or another length.
    Rows without an id, and vectors with null or non-finite components, take no
    part; repeated queries have results each.  Runs when called.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    spark, path = vectors.sparkSession, work_dir(vectors.sparkSession, "best")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    number, block = 0, []

    def search_all(block: list) -> None:
        by_length = {}
        for n, (i, v) in enumerate(block, number - len(block)):
            by_length.setdefault(len(v), []).append((n, i, v))
        sent = spark.sparkContext.broadcast({d: tuple(np.array(x, np.int64) for x in zip(*own, strict=True)) for d, own in by_length.items()})

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = {d: Best(v.reshape(len(own), d), own, k) for d, (_, own, v) in sent.value.items()}
            for batch in batches:
                ids, column = batch.column("vec_id").to_numpy(), batch.column("vector")
                lengths = np.diff(column.offsets.to_numpy())
                values = column.flatten().to_numpy()
                for d in np.unique(lengths):
                    if d in best:
                        own = lengths == d
                        best[d].search(ids[own], values[np.repeat(own, lengths)].reshape(own.sum(), d))
            for d, (numbers, own, _) in sent.value.items():
                for n, i, (scores, names) in zip(numbers, own, best[d].found, strict=True):
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (np.full(len(names), n), np.full(len(names), i), names, scores)], ["query", "query_id", "vec_id", "score"])

        found = rows.select("vec_id", "vector").mapInArrow(scan, "query long, query_id long, vec_id long, score long")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
        sent.destroy()

    for row in rows.where("is_query").select("vec_id", "vector").toLocalIterator():
        number += 1
        block.append((row[0], row[1]))
        if len(block) == QUERIES:
            search_all(block)
            block = []
    if block or not number:
        search_all(block)
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(path)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
