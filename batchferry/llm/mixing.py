"""Mixing sources to target weights.

The words of each source are packed into blocks of fixed length, documents one
after another in the order of their hashes.  The output is a number of shards;
for each, a multinomial draw says how many blocks every source gives.  A
source's n-th block in the output is found by a pseudorandom permutation of its
block numbers, a new one for each pass over the source, so that no block comes a
second time before all have come once.  Blocks are then joined by number.

Draws and permutations depend on the seed alone: reruns and retried tasks agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchferry.llm.common import WORD, as_bytes, map_batches, settled, table

#: Words in a block, blocks in a shard, and shards whose draws one task makes.
BLOCK, SHARD, GROUP = 128, 1 << 12, 1 << 12
#: Documents whose places are counted up together.
PACK = 4096
WEIGHTS, SHARE, MAX_REPEATS = (5.0, 2.0, 1.0), 1.5, 2.0
ROUNDS = 4


def targets_of(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MAX_REPEATS) -> list[float]:
    """Words to take from sources of the given sizes: `share` of all words by
    weight (repeating), but no more than `most` times a source; what is over
    goes to the others by weight."""
    weight = np.resize(np.array(weights, float), len(sizes))
    limit = most * np.array(sizes, float)
    target, full = np.zeros(len(sizes)), np.zeros(len(sizes), bool)
    while not full.all():
        left = share * sum(sizes) - limit[full].sum()
        target = np.where(full, limit, left * weight / weight[~full].sum())
        over = ~full & (target > limit)
        if not over.any():
            break
        full |= over
    return np.minimum(target, limit).tolist()


def draw_shards(blocks: list[int], shard: int, seed: int) -> np.ndarray:
    """How many blocks each shard (row) takes from each source (column), so that
    the columns add up to `blocks`: multinomial draws from what is left."""
    rng, left, rows = np.random.default_rng(seed), np.array(blocks, np.int64), []
    while left.sum() > shard:
        counts = np.zeros_like(left)
        while (missing := shard - counts.sum()) > 0:
            free = left - counts
            counts += np.minimum(rng.multinomial(missing, free / free.sum()), free)
        rows.append(counts)
        left = left - counts
    return np.array([*rows, left])


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a permutation of 0 .. size - 1, chosen by key, puts each index."""
    index, size, key = (np.asarray(x).astype(np.uint64) for x in (index, size, key))
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2).astype(float) + 1) / 2)).astype(np.uint64)
    mask, out, open_ = (np.uint64(1) << half) - np.uint64(1), index.copy(), np.ones(len(index), bool)
    while open_.any():
        # A Feistel network permutes all numbers of 2 * half bits; it is
        # repeated for those that land beyond size.
        h, m, k = half[open_], mask[open_], key[open_]
        left, right = out[open_] >> h, out[open_] & m
        for step in range(ROUNDS):
            mixed = (right + k * np.uint64(2 * step + 3)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32)) & m
        out[open_] = left << h | right
        open_ = out >= size
    return out.astype(np.int64)


def sized(docs: DataFrame) -> DataFrame:
    """One row for each distinct document (doc_id, source, text): id, source,
    text_hash and size, its number of words."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return settled(docs.select(F.col("doc_id").cast("long").alias("id"), "source", F.xxhash64("text").alias("text_hash"), size.alias("size")).distinct())


def source_plan(sizes: DataFrame, **how) -> pd.DataFrame:
    """Sources in code point order, null last: source, number, source_size, target, documents."""
    rows = sizes.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    rows.sort(key=lambda r: (r[0] is None, (r[0] or "").encode("utf-8", "surrogatepass")))
    target = targets_of([r[1] for r in rows], **how)
    return pd.DataFrame({"source": pd.Series([r[0] for r in rows], dtype=object), "number": range(len(rows)), "source_size": [r[1] for r in rows], "target": target, "documents": [r[2] for r in rows]})


def mixed_spans(sizes: DataFrame, plan: pd.DataFrame, block: int = BLOCK, shard: int = SHARD, seed: int = 0) -> DataFrame:
    """The blocks of the mix as spans of words: number (the source), block, part
    (a span's place in its block), id, text_hash, first_word, n_words and slots,
    the block's places in the mix (shard, slot)."""
    spark = sizes.sparkSession
    n_blocks = [-(-int(n) // block) for n in plan["source_size"]]
    wanted = [min(int(2 * n), round(t * n / s)) if s else 0 for n, t, s in zip(n_blocks, plan["target"], plan["source_size"], strict=True)]
    # Groups of shards are drawn first, then each group's shards from its share.
    groups = draw_shards(wanted, shard * GROUP, seed) if len(plan) else np.zeros((0, 0), np.int64)
    shares = [(g, c.tolist(), e.tolist()) for g, (c, e) in enumerate(zip(groups, groups.cumsum(axis=0) - groups, strict=True))]

    def draw(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        rows = []
        for group, share, before in zip(*(batch.column(c).to_pylist() for c in ("group", "share", "before")), strict=True):
            counts = draw_shards(share, shard, seed + 1_000_003 * (group + 1))
            earlier = counts.cumsum(axis=0) - counts + np.array(before)
            for s, c in enumerate(counts):
                at = c.cumsum() - c
                rows += [(group * GROUP + s, int(c.sum()), k, n_blocks[k], int(earlier[s, k]), int(at[k]), int(c[k])) for k in np.flatnonzero(c).tolist()]
        if not rows:
            return None
        kinds = (pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 4)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["shard", "shard_blocks", "number", "n_blocks", "before", "at", "n"])

    drawn = spark.createDataFrame(shares, "group long, share array<long>, before array<long>").repartition(max(1, len(shares)))
    draws = map_batches(drawn, draw, "shard long, shard_blocks long, number int, n_blocks long, before long, at long, n long")
    # The draws are small, what they stand for isn't: 65,536 slots to a task.
    spread = draws.repartition(1 + (sum(wanted) >> 16), "shard", "number")
    taken = spread.withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = {name: batch.column(name).to_numpy() for name in batch.schema.names}
        turn, index = np.divmod(x["before"] + x["i"], x["n_blocks"])
        key = np.uint64(seed) * np.uint64(1_000_003) + x["number"].astype(np.uint64) * np.uint64(65_537) + turn.astype(np.uint64)
        found = permuted(index, x["n_blocks"], key)
        slot = permuted(x["at"] + x["i"], x["shard_blocks"], np.uint64(seed) * np.uint64(7) + x["shard"].astype(np.uint64))
        return pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(slot), batch.column("number"), pa.array(found)], ["shard", "slot", "number", "block"])

    slots = map_batches(taken, place, "shard long, slot long, number int, block long")

    # Where each document starts among the words of its source: a running sum
    # over packs of documents, and one within each pack.
    numbers = spark.createDataFrame(list(zip(plan["source"], plan["number"], strict=True)), "name string, number int")
    packs = max(1, int(plan["documents"].sum()) // PACK)
    docs = sizes.where("size > 0").join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name")))
    docs = docs.select("number", "id", "text_hash", "size", F.pmod(F.xxhash64("id", "text_hash"), F.lit(packs)).alias("pack"))
    earlier = Window.partitionBy("number").orderBy("pack").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.groupBy("number", "pack").agg(F.sum("size").alias("words")).withColumn("pack_start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    within = Window.partitionBy("number", "pack").orderBy("id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    placed = docs.withColumn("end", F.sum("size").over(within)).join(starts.drop("words"), ["number", "pack"])
    placed = placed.withColumn("start", F.col("pack_start") + F.col("end") - F.col("size"))
    blocks = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))))
    first = F.greatest(F.col("block") * block, "start")
    spans = blocks.select("number", "block", "id", "text_hash", (first - F.col("block") * block).cast("int").alias("part"), (first - F.col("start")).alias("first_word"), (F.least((F.col("block") + 1) * block, F.col("start") + F.col("size")) - first).alias("n_words"))
    # A block that comes twice is one row up to the end, so that its text is moved once.
    places = slots.groupBy("number", "block").agg(F.collect_list(F.struct("shard", "slot")).alias("slots"))
    # Spark takes the slots for as small as the draws; they are as many as the blocks.
    return places.hint("merge").join(spans, ["number", "block"])


def joined_blocks(docs: DataFrame, sizes: DataFrame, plan: pd.DataFrame, block: int = BLOCK, shard: int = SHARD, seed: int = 0) -> DataFrame:
    """The blocks of a plan: shard, slot, number (the source) and parts, the
    pieces of documents in their order (part, n_words, doc_id, text_hash, text)."""
    spans = mixed_spans(sizes, plan, block, shard, seed)
    # A null id is 0 with a flag: plain keys let the spans of a document stay where
    # they were gathered when its text joins them.
    key = ["key", "no_id", "own_hash"]
    keyed = spans.select(F.coalesce("id", F.lit(0)).alias("key"), F.isnull("id").alias("no_id"), F.col("text_hash").alias("own_hash"), F.struct("number", "block", "part", "first_word", "n_words", "slots").alias("span"))
    wanted = keyed.groupBy(*key).agg(F.collect_list("span").alias("spans"))
    own_id = F.col("doc_id").cast("long")
    rows = docs.select(own_id.alias("own_id"), F.coalesce(own_id, F.lit(0)).alias("key"), F.isnull(own_id).alias("no_id"), F.xxhash64("text").alias("own_hash"), as_bytes("text").alias("text"))
    rows = rows.join(wanted, key)
    blank = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for doc_id, text_hash, text, own in zip(*(batch.column(c).to_pylist() for c in ("own_id", "own_hash", "text", "spans")), strict=True):
            gaps = np.concatenate(([True], blank[np.frombuffer(text, np.uint8)], [True]))
            starts, ends = np.flatnonzero(gaps[:-1] & ~gaps[1:]), np.flatnonzero(~gaps[:-1] & gaps[1:])
            for s in own:
                piece = text[starts[s["first_word"]] : ends[s["first_word"] + s["n_words"] - 1]]
                out.append((s["number"], s["block"], s["slots"], s["part"], s["n_words"], doc_id, text_hash, piece.decode("utf-8", "replace")))
        places = pa.list_(pa.struct([("shard", pa.int64()), ("slot", pa.int64())]))
        kinds = (pa.int32(), pa.int64(), places, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], ["number", "block", "slots", "part", "n_words", "doc_id", "text_hash", "text"])

    pieces = map_batches(rows.select("own_id", "own_hash", "text", "spans"), cut, "number int, block long, slots array<struct<shard: long, slot: long>>, part int, n_words long, doc_id long, text_hash long, text string")
    # Repeated rows give the same piece more than once.
    parts = F.array_sort(F.collect_set(F.struct("part", "n_words", "doc_id", "text_hash", "text")))
    whole = pieces.groupBy("number", "block").agg(F.first("slots").alias("slots"), parts.alias("parts"))
    return whole.select(F.inline("slots"), "number", "parts")


def mixed_blocks(docs: DataFrame, seed: int = 0, block: int = BLOCK, shard: int = SHARD, **how) -> DataFrame:
    """The mixed training blocks of docs (doc_id, source, text): shard, slot,
    source, n_words, doc_ids (in the order of their text) and text.

    A word is a run without ASCII white space.  Texts keep the white space
    between their words; documents in a block are separated by an empty line.
    Documents without words give nothing, repeated rows count once, and a null
    source is a source of its own.  how: see targets_of().
    """
    sizes = sized(docs)
    plan = source_plan(sizes, **how)
    names = docs.sparkSession.createDataFrame(list(zip(plan["source"], plan["number"], strict=True)), "source string, number int")
    total = F.aggregate("parts.n_words", F.lit(0).cast("long"), lambda a, n: a + n)
    whole = joined_blocks(docs, sizes, plan, block, shard, seed).join(F.broadcast(names), "number")
    return whole.select("shard", "slot", "source", total.alias("n_words"), F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.text", "\n\n").alias("text"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the blocks of the mix hold of every document: doc_id, size, its
    source's size and target, and taken, all in words."""
    docs = table(spark, data_dir, "documents")
    sizes = sized(docs)
    plan = source_plan(sizes)
    held = joined_blocks(docs, sizes, plan).select("number", F.explode("parts").alias("p"))
    words = F.coalesce(F.regexp_count("p.text", F.lit(WORD)), F.lit(0))
    taken = held.groupBy(F.col("p.doc_id").alias("taken_id"), F.col("p.text_hash").alias("taken_hash"), "number").agg(F.sum(words).alias("taken"))
    sources = spark.createDataFrame(list(plan[["source", "number", "source_size", "target"]].itertuples(index=False, name=None)), "name string, own_number int, source_size long, target double")
    rows = sizes.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
    same = F.col("id").eqNullSafe(F.col("taken_id")) & (F.col("text_hash") == F.col("taken_hash")) & (F.col("own_number") == F.col("number"))
    return rows.join(taken, same, "left").select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
