"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Every text becomes a 64-bit fingerprint of its word shingles.  Fingerprints that
differ in at most `distance` bits are linked, and linked documents form groups.

To find the links, each distinct fingerprint is cut down by 2^(distance + 1) - 1
bit masks.  Bit i carries a vector of distance + 1 bits, and mask v keeps the
bits whose vector has an odd overlap with v.  Any `distance` vectors leave some
v without an odd overlap, so whichever bits a pair differs in, one mask ignores
all of them: the pair always meets, with no chance involved.

Fingerprints that meet another are then joined exactly, without comparing all
pairs: two that differ in two bits share a neighbour at one bit from both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchferry.llm.common import as_bytes, map_batches, settled, table
from batchferry.llm.components import components

SEED = 42
SHINGLE, DISTANCE = 3, 2


def signed(bits: int) -> int:
    """A 64-bit pattern as the long that has it."""
    return bits - (1 << 64) if bits >> 63 else bits


def covering_masks(distance: int) -> list[int]:
    """Masks of which one ignores any `distance` given bits."""
    vectors = [i % ((2 << distance) - 1) + 1 for i in range(64)]
    return [sum((v & x).bit_count() % 2 << i for i, x in enumerate(vectors)) for v in range(1, 2 << distance)]


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Each bit is 1 if it is set in over half of the hashes of the text's
    shingles; A-Z are lower-cased, repeats count, no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    count, ones = len(words) - width + 1, np.zeros(64, np.int64)
    digest, spans = xxhash.xxh64_intdigest, zip(starts[:count].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, count)
    for part in range(0, count, 1 << 14):
        ones += np.unpackbits(hashes[part : part + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, text_hash and fingerprint (a long) of every row; a null text has no words."""

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), as_bytes("text").alias("text"))
    return map_batches(rows, each, "doc_id long, text_hash long, fingerprint long")


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links a, b that join all fingerprints at most `distance` (0, 1 or 2) bits
    apart.  Each set that shares a neighbour is linked to its smallest member,
    so a set of n has n links."""
    if distance not in (0, 1, 2):
        raise ValueError("distance must be 0, 1 or 2")
    distinct = prints.select("fingerprint").distinct()
    if distance == 0:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    masks = [signed(m) for m in covering_masks(distance)]
    cut = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "cut")
    met = distinct.select("fingerprint", cut)
    busy = met.groupBy("mask", "cut").agg(F.count("*").alias("n")).where("n > 1").select("mask", "cut")
    candidates = met.join(busy, ["mask", "cut"])
    # Where a pair meets, its differing bits are among those that the mask ignores.
    free = F.get(F.array(*[F.array(*[F.lit(signed(1 << i)) for i in range(64) if not m >> i & 1]) for m in masks]), F.col("mask"))
    around = F.concat(F.array("fingerprint"), F.transform(free, lambda bit: F.col("fingerprint").bitwiseXOR(bit)))
    near = candidates.select("fingerprint", F.explode(around).alias("middle")).distinct()
    if distance == 1:
        homes = distinct.select(F.col("fingerprint").alias("b"))
        return near.join(homes, near.middle == homes.b).select(F.col("fingerprint").alias("a"), "b").where("a <> b")
    least = near.groupBy("middle").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return near.join(least, "middle").select(F.col("fingerprint").alias("a"), "b").where("a <> b").distinct()


def with_roots(members: DataFrame, prints: DataFrame, distance: int) -> DataFrame:
    """members (fingerprint) with column root, the same for all that links between prints join."""
    roots = components(fingerprint_links(prints, distance)).withColumnRenamed("node", "fingerprint")
    return members.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of docs (doc_id, text):
    the smallest doc_id that it reaches over links, itself included.  Null ids
    are grouped but never name a group; texts without words link to each other."""
    prints = settled(fingerprints(docs, shingle))
    members = with_roots(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("own")), prints, distance)
    groups = members.groupBy("root").agg(F.min("own").alias("component_id"))
    named = members.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """docs with one row of every group of near duplicates: the one with the
    smallest doc_id, and of texts that share this id the one with the smallest
    hash.  Unlike texts stay even if they have the same id.  Rows without an id
    can't stand for a group and all stay."""
    prints = settled(fingerprints(docs, shingle))
    smallest = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min(F.struct("doc_id", "text_hash")).alias("own"))
    kept = with_roots(smallest, prints, distance).groupBy("root").agg(F.min("own").alias("own")).select(F.col("own.doc_id").alias("kept_id"), F.col("own.text_hash").alias("kept_hash"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    stay = rows.join(kept, (F.col("id") == F.col("kept_id")) & (F.col("hash") == F.col("kept_hash")), "left").where("id is null or kept_id is not null")
    repeats = Window.partitionBy("id", "hash").orderBy("hash")
    return stay.withColumn("nth", F.row_number().over(repeats)).where("nth = 1 or id is null").select("row.*")


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits and its group of near duplicates."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
