"""Exact k nearest neighbours within groups, without a row per pair.

Vectors of each group are hashed into blocks of about BLOCK_ROWS queries or
candidates; each (query block, candidate block) pair of a group meets in one
task, which computes the exact local top k in NumPy, and the local results are
merged per query.  Blocks keep a hot group spread over many tasks, and pairs of
vectors are only ever formed inside a task, QUERY_CHUNK queries at a time.
Vectors are stored first and then shuffled once, straight to their pairs of
blocks.

Inside a task, single-precision matrix products bound every distance, and only
the candidates that these bounds leave are measured in double precision.

Every query block meets every candidate block of its group, so the shuffled
volume grows with n_queries * n_candidates / BLOCK_ROWS; it is least, for the
vectors that a task holds, when both kinds of blocks are as large.  Pruning
cells by the triangle inequality was measured on the training samples and ruled
out nothing: in 64 dimensions a sample's fifth-nearest distance is close to the
typical distance between samples, so an exact search has to look everywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from batchferry.session import work_dir

BLOCK_ROWS = 32768
QUERY_CHUNK = 128
#: Candidates of a block whose distances one matrix product bounds.
SLAB_ROWS = 2048
#: Distances that are measured in double precision at a time.
EXACT_CHUNK = 512
#: Vectors longer than this could overflow single precision; they are measured directly.
LONGEST = 1e15

PAIR_OUT = StructType(
    [
        StructField("sample_id", LongType()),
        StructField("neighbor_id", LongType()),
        StructField("distance", DoubleType()),
    ]
)


def _matrix(vecs: pa.Array) -> np.ndarray:
    """Equal-length float lists as a float64 matrix of their float32 values."""
    if len(vecs) == 0:
        return np.zeros((0, 0))
    flat = vecs.flatten().to_numpy(zero_copy_only=False).astype(np.float32).astype(np.float64)
    return flat.reshape(len(vecs), -1)


def _few_copies(c: np.ndarray, cid: np.ndarray, k: int) -> np.ndarray:
    """The candidates without those that have k equal vectors with smaller ids,
    which are among no query's k nearest."""
    same = np.unique(np.ascontiguousarray(c).view(f"V{c.itemsize * c.shape[1]}").ravel(), return_inverse=True)[1]
    order = np.lexsort((cid, same))
    earlier = np.arange(len(c)) - np.searchsorted(same[order], same[order])
    return np.sort(order[earlier < k])


def _near(q: np.ndarray, c: np.ndarray, k: int):
    """For QUERY_CHUNK queries at a time, pairs (query, candidate) that hold
    every query's k nearest candidates, and few others.

    A product of float32 matrices gives |c|^2 - 2qc, which orders the candidates
    of a query, up to a rounding error.  Candidates SLAB_ROWS apart form a set.
    The k-th smallest of the sets' minima is no less than the k-th smallest
    value, so that sets above it, by more than the error, hold no neighbour."""
    n, dims = c.shape
    width = min(n, max(SLAB_ROWS, k))
    lengths = (c * c).sum(axis=1)
    right = np.column_stack((c, lengths)).astype(np.float32)
    left = np.column_stack((-2 * q, np.ones(len(q)))).astype(np.float32)
    error = (dims + 8) * np.finfo(np.float32).eps * (np.sqrt((q * q).sum(axis=1)) + np.sqrt(lengths.max())) ** 2 + 1e-30
    whole = n - n % width
    products = np.empty((min(QUERY_CHUNK, len(q)), width), np.float32)
    for lo in range(0, len(q), QUERY_CHUNK):
        part = left[lo : lo + QUERY_CHUNK]
        least, values = part @ right[:width].T, products[: len(part)]
        for start in range(width, whole, width):
            np.minimum(least, np.matmul(part, right[start : start + width].T, out=values), out=least)
        if whole < n:
            rest = least[:, : n - whole]
            np.minimum(rest, part @ right[whole:].T, out=rest)
        limit = np.partition(least, k - 1, axis=1)[:, k - 1] + 2 * error[lo : lo + QUERY_CHUNK]
        rows, sets = np.nonzero(least <= limit[:, None])
        members = sets[:, None] + np.arange(0, n, width)
        inside = members < n
        yield lo + np.repeat(rows, inside.sum(axis=1)), members[inside]


def _every(q: np.ndarray, c: np.ndarray, k: int):
    """All pairs (query, candidate), some whole queries at a time."""
    step = max(1, EXACT_CHUNK // len(c))
    for lo in range(0, len(q), step):
        rows = np.arange(lo, min(lo + step, len(q)))
        yield np.repeat(rows, len(c)), np.tile(np.arange(len(c)), len(rows))


def _top_k(q: np.ndarray, c: np.ndarray, cid: np.ndarray, k: int, pairs):
    """Each query's k nearest among its pairs, ties to the smaller candidate id:
    query numbers, candidate ids and distances."""
    for rows, cols in pairs:
        d2 = np.empty(len(rows))
        for lo in range(0, len(rows), EXACT_CHUNK):
            some = slice(lo, lo + EXACT_CHUNK)
            d2[some] = ((q[rows[some]] - c[cols[some]]) ** 2).sum(axis=1)
        order = np.lexsort((cid[cols], d2, rows))
        first = np.searchsorted(rows[order], rows[order])
        order = order[np.arange(len(order)) - first < k]
        yield rows[order], cid[cols[order]], np.sqrt(d2[order])


def _block_top_k(k: int):
    """Exact top k per query of one (query block, candidate block) pair, ties
    to the smaller neighbour id.  Vectors too long for single precision, or
    infinite, meet all others in double precision, so that a query may have up
    to k results from each kind of candidate."""

    def run(batches):
        for batch in batches:
            for q_ids, q_vecs, c_ids, c_vecs in zip(*(batch.column(name) for name in ("q_ids", "q_vecs", "c_ids", "c_vecs")), strict=True):
                qid, cid = (ids.values.to_numpy() for ids in (q_ids, c_ids))
                q, c = _matrix(q_vecs.values), _matrix(c_vecs.values)
                kept = _few_copies(c, cid, k)
                c, cid = c[kept], cid[kept]
                q_short, c_short = ((m * m).sum(axis=1) < LONGEST**2 for m in (q, c))
                for mine, others, pairs in ((q_short, c_short, _near), (q_short, ~c_short, _every), (~q_short, c_short | True, _every)):
                    if mine.any() and others.any():
                        own, near = q[mine], c[others]
                        with np.errstate(invalid="ignore"):
                            for rows, ids, distances in _top_k(own, near, cid[others], k, pairs(own, near, min(k, len(near)))):
                                yield pa.RecordBatch.from_arrays([pa.array(qid[mine][rows]), pa.array(ids), pa.array(distances)], names=PAIR_OUT.names)

    return run


def _merge(local: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("sample_id").orderBy("distance", "neighbor_id")
    return (
        local.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("sample_id", "rank", "neighbor_id", "distance")
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    """df as a table in the shared work folder: made once, and of a size that
    Spark knows when it plans a join."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _block_counts(vectors: DataFrame) -> DataFrame:
    """q_blocks and c_blocks of every group that has queries and candidates."""
    query = F.col("_query")
    counts = [F.ceil(F.count_if(side) / F.lit(BLOCK_ROWS)).alias(name) for side, name in ((query, "q_blocks"), (~query, "c_blocks"))]
    return vectors.groupBy("_g").agg(*counts).where("q_blocks > 0 AND c_blocks > 0")


def _in_blocks(vectors: DataFrame, sizes: DataFrame, side: str, other: str) -> GroupedData:
    """Vectors by pair of blocks: each is hashed into a block of its group and
    meets every block of the other side."""
    block = F.pmod(F.xxhash64("_id"), F.col(f"{side}_blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1))
    placed = vectors.join(sizes, "_g").select("_g", block.alias(f"{side}_block"), others.alias(f"{other}_block"), "_id", "_vec")
    # Both sides come from one table; toDF() tells their columns apart.
    return placed.toDF(*placed.columns).groupBy("_g", "q_block", "c_block")


def _pair_top_k(k: int):
    """_block_top_k for the vectors of one pair of blocks."""
    top_k = _block_top_k(k)

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        columns = [t.column(name).combine_chunks() for t in (queries, candidates) for name in ("_id", "_vec")]
        row = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
        pair = pa.RecordBatch.from_arrays(row, names=["q_ids", "q_vecs", "c_ids", "c_vecs"])
        found = top_k([pair]) if queries.num_rows and candidates.num_rows else []
        return pa.Table.from_batches(found, pa.schema([("sample_id", pa.int64()), ("neighbor_id", pa.int64()), ("distance", pa.float64())]))

    return run


def _all_block_pairs(queries: DataFrame, cands: DataFrame, k: int) -> DataFrame:
    both = queries.withColumn("_query", F.lit(True)).unionByName(cands.withColumn("_query", F.lit(False)))
    vectors = _stored(both, "vectors")
    sizes = _stored(_block_counts(vectors), "block-counts")
    q = _in_blocks(vectors.where("_query"), sizes, "q", "c")
    c = _in_blocks(vectors.where("NOT _query"), sizes, "c", "q")
    return _merge(q.cogroup(c).applyInArrow(_pair_top_k(k), PAIR_OUT), k)


def nearest_within_groups(queries: DataFrame, candidates: DataFrame, group: str, id_col: str, vec_col: str, k: int) -> DataFrame:
    """For each query row, its k nearest candidate rows of the same group by
    Euclidean distance of the float32 vectors (computed in double), ties to
    the smaller candidate id.  Returns sample_id, rank, neighbor_id, distance.
    Vectors of one group must have the same length, and ids must not be null."""
    q = queries.select(F.col(group).alias("_g"), F.col(id_col).cast("long").alias("_id"), F.col(vec_col).alias("_vec"))
    c = candidates.select(F.col(group).alias("_g"), F.col(id_col).cast("long").alias("_id"), F.col(vec_col).alias("_vec"))
    return _all_block_pairs(q, c, k)
