"""Removing passages that occur more than once, byte by byte, with suffix arrays.

A byte goes if a string of `length` bytes that covers it also starts somewhere
else.  One suffix array of a whole corpus can't be built in tasks of bounded
size, so the strings are first dealt into groups that can't repeat each other:

1.  Each string of `length` bytes belongs to the anchor inside it, the place
    whose next bytes have the smallest hash.  Equal strings have equal anchors,
    and neighbouring strings mostly share theirs, so an anchor's strings form
    one short segment of text.
2.  Anchors that occur once have no repeats.  Of segments that are equal as a
    whole, two are searched for all of them.
3.  These pairs, and the different segments around equal anchors, are searched
    with a suffix array for each group.  Only the suffixes smaller than their
    successors are sorted; scans over the buckets of first bytes put the others
    in place.  Neighbours with a common prefix of `length` bytes are repeats.

Groups with very many different segments, such as the edges of a passage that
countless documents quote, are resolved by counting their strings' hashes, which
needs no group in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchferry.llm.common import as_bytes, map_batches, stored, table

LENGTH = 200
#: Text is hashed in pieces of so many bytes, each with what follows for one string.
PIECE = 1 << 18
#: A suffix array covers about so much text (small ones sort faster), and a group at most so many segments.
ARRAY_BYTES, GROUP = 1 << 17, 4000


def suffix_array(text: bytes, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Places in text in the order of their suffixes, by `depth` bytes at least:
    all places, or the wanted ones (a mask) and those that are needed for them."""
    codes, n = np.frombuffer(text, np.uint8), len(text)
    rises = np.sign(np.diff(codes.astype(np.int16), append=-1))
    # Within a run of one byte, the run's end decides.
    decided = np.minimum.accumulate(np.where(rises != 0, np.arange(n), n)[::-1])[::-1]
    smaller = rises[decided] > 0
    if wanted is None:
        wanted = np.ones(n, bool)
    else:
        # A larger suffix needs its successors up to the next smaller one.
        latest = np.maximum.accumulate(np.where(wanted, np.arange(n), -1))
        sorted_before = np.concatenate(([0], np.cumsum(smaller)))[:-1]
        wanted = wanted | (latest >= 0) & (sorted_before == sorted_before[latest])
    direct = np.array(sorted(np.flatnonzero(smaller & wanted).tolist(), key=lambda i: text[i : i + depth]), np.int64)
    own = codes[direct]
    waiting: dict[int, list[np.ndarray]] = {int(codes[-1]): [np.array([n - 1])]} if wanted[-1] else {}
    out = []
    for byte in np.unique(codes[wanted]).tolist():
        latest = np.concatenate(waiting.pop(byte, [np.empty(0, np.int64)]))
        bucket = []
        while len(latest):
            bucket.append(latest)
            before = latest[latest > 0] - 1
            latest = before[(codes[before] == byte) & wanted[before]]
        bucket = np.concatenate([*bucket, direct[np.searchsorted(own, byte) : np.searchsorted(own, byte, "right")]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(codes[before] > byte) & wanted[before]]
        before = before[np.argsort(codes[before], kind="stable")]
        first, starts = np.unique(codes[before], return_index=True)
        for code, part in zip(first.tolist(), np.split(before, starts[1:]), strict=False):
            waiting.setdefault(code, []).append(part)
    return np.concatenate(out)


def shares_prefix(text: bytes, order: np.ndarray, length: int) -> np.ndarray:
    """For each place in order but the first, whether `length` bytes from there
    equal those from the place before; length is 8 or more."""
    words = np.ndarray(len(text), "<u8", text + bytes(length + 8), strides=(1,))
    same = 1 + np.flatnonzero(np.maximum(order[1:], order[:-1]) + length <= len(text))
    for at in [*range(0, length - 8, 8), length - 8]:
        same = same[words[order[same] + at] == words[order[same - 1] + at]]
    out = np.zeros(len(order), bool)
    out[same] = True
    return out[1:]


def repeats_in(segments: list[bytes], length: int) -> list[np.ndarray]:
    """For each segment, where strings start that occur elsewhere in the segments."""
    text, sizes = b"".join(segments), np.array([len(s) for s in segments])
    ends = np.cumsum(sizes)
    starts = np.arange(len(text)) + length <= np.repeat(ends, sizes)
    order = suffix_array(text, length, starts)
    run = np.concatenate(([0], np.cumsum(~shares_prefix(text, order, length))))
    segment = np.searchsorted(ends, order, "right")
    inside = starts[order]
    order, run, segment = order[inside], run[inside], segment[inside]
    again = np.bincount(run)[run] > 1
    places, segment = order[again] - (ends - sizes)[segment[again]], segment[again]
    by_segment = np.lexsort((places, segment))
    return np.split(places[by_segment], np.searchsorted(segment[by_segment], np.arange(1, len(segments))))


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each anchor, and the first and last start of its strings."""
    width = 1 << ((length // 4).bit_length() - 1)
    span, found = length - width + 1, []
    for at in range(0, len(text) - length + 1, PIECE):
        hashed = np.frombuffer(text[at : at + PIECE + length - 1], np.uint8).astype(np.uint64) + np.uint64(1)
        n, step = len(hashed) - length + 1, 1
        while step < width:
            hashed = hashed[:-step] * np.uint64(0x9E3779B97F4A7C15) + (hashed[step:] ^ hashed[step:] >> np.uint64(29))
            step *= 2
        hashed = (hashed ^ hashed >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
        # The smallest hash of each string, ties to the left: the place takes the low bits.
        mixed = hashed & ~np.uint64(2 * PIECE - 1) | np.arange(len(hashed), dtype=np.uint64)
        rows = np.concatenate((mixed, np.full(-len(mixed) % span, np.iinfo(np.uint64).max))).reshape(-1, span)
        after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
        upto = np.minimum.accumulate(rows, axis=1).ravel()[span - 1 : span - 1 + n]
        place = (np.minimum(after, upto) & np.uint64(2 * PIECE - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        found.append((hashed[place[first]].view(np.int64), first + at, np.append(first[1:], n) - 1 + at))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3


def keyed(docs: DataFrame) -> DataFrame:
    """Texts with what names them.  Both joins with texts start from the same
    table, so that Spark shuffles it once."""
    return docs.select(F.col("doc_id").cast("long").alias("own_id"), F.xxhash64("text").alias("own_hash"), as_bytes("text").alias("text"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """Bytes of docs (doc_id, text) that repeated strings cover: doc_id,
    text_hash and spans, an array of (start, stop) in no order, which may overlap.
    Rows with equal doc_id and text have one row here."""
    if length < 16:
        raise ValueError("length must be 16 or more")
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"), as_bytes("text").alias("text")).where(F.octet_length("text") >= length)

    def keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([anchors(t, length)[0] for t in batch.column("text").to_pylist()]))], ["key"])

    def places(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, whole = [], []
        for number, text in enumerate(batch.column("text").to_pylist()):
            key, first, last = anchors(text, length)
            found.append((np.full(len(key), number), key, first, last + length))
            whole += [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), (last + length).tolist(), strict=True)]
        number, key, start, stop = (np.concatenate(c) for c in zip(*found, strict=True))
        ids = [batch.column(c).take(pa.array(number)) for c in ("id", "text_hash")]
        return pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.array(whole, np.uint64).view(np.int64)), *ids, pa.array(start), pa.array(stop)], ["key", "whole", "id", "text_hash", "start", "stop"])

    # Two scans cost less than keeping all anchors: most occur once.
    # Stored, both sides of the join are plain tables, whose hot keys Spark can split.
    common = stored(map_batches(rows.select("text"), keys, "key long").groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "common")
    found = stored(map_batches(rows, places, "key long, whole long, id long, text_hash long, start long, stop long").join(common.hint("merge"), "key"), "anchors")

    place = F.struct("id", "text_hash", "start", "stop")
    contents = stored(found.groupBy("key", "whole").agg(F.count("*").alias("n"), F.min(place).alias("one"), F.max(place).alias("other")), "contents")
    # Two copies of each repeated segment are searched by themselves.  `base` is
    # where a segment's places count from: its document's start or its own.
    copies = F.posexplode(F.array("one", "other")).alias("second", "at")
    pairs = contents.where("n > 1").select("key", "whole", copies)
    pairs = pairs.select("at.*", F.xxhash64("key", "whole").alias("bin"), "key", "whole", (F.col("second") == 0).alias("open"), F.lit(0).cast("long").alias("base"))
    sizes = contents.groupBy("key").agg(F.count("*").alias("segments")).where("segments > 1")
    mixed = contents.join(sizes, "key").select("one.*", F.col("key").alias("bin"), "key", F.lit(None).cast("long").alias("whole"), (F.col("n") == 1).alias("open"), F.col("one.start").alias("base"), "segments")

    def cut(some: DataFrame) -> DataFrame:
        """The segments' text."""
        wanted = some.groupBy("id", "text_hash").agg(F.collect_list(F.struct("bin", "key", "whole", "open", "base", "start", "stop")).alias("cuts"))
        texts = keyed(docs).join(wanted, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")))
        segment = F.substring("text", F.col("cut.start").cast("int") + 1, (F.col("cut.stop") - F.col("cut.start")).cast("int"))
        return texts.select("id", "text_hash", "text", F.explode("cuts").alias("cut")).select("cut.bin", "cut.key", "cut.whole", "id", "text_hash", "cut.open", "cut.base", segment.alias("segment"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(own: list[tuple]) -> pa.RecordBatch:
            out = []
            for (_, key, whole, doc_id, text_hash, is_open, base, _), starts in zip(own, repeats_in([r[-1] for r in own], length), strict=True):
                if is_open and len(starts):
                    # Strings that overlap or touch make one span.
                    breaks = np.flatnonzero(np.diff(starts) > length)
                    firsts, lasts = starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]
                    out += [(key, whole, doc_id, text_hash, base + a, base + b + length) for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*out, strict=True)) or [[]] * 6], ["key", "whole", "id", "text_hash", "start", "stop"])

        own, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("bin", "key", "whole", "id", "text_hash", "open", "base", "segment")), strict=True):
                if size >= ARRAY_BYTES and row[0] != own[-1][0]:
                    yield spans(own)
                    own, size = [], 0
                own.append(row)
                size += len(row[-1])
        if own:
            yield spans(own)

    few = cut(mixed.where(F.col("segments") <= group).drop("segments").unionByName(pairs)).repartition("bin").sortWithinPartitions("bin")
    searched = stored(few.mapInArrow(search, "key long, whole long, id long, text_hash long, start long, stop long"), "searched")
    # What was found in one copy holds for all.
    inside = searched.where("whole is not null").select("key", "whole", F.col("start").alias("first"), F.col("stop").alias("last")).distinct()
    again = found.join(inside, ["key", "whole"]).select("id", "text_hash", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last")).alias("stop"))
    alone = searched.where("whole is null").select("id", "text_hash", "start", "stop")

    at = F.explode(F.sequence(F.lit(0), F.octet_length("segment") - length)).alias("at")
    strings = cut(mixed.where(F.col("segments") > group)).select("id", "text_hash", "open", "base", "segment", at)
    string = F.substring("segment", F.col("at") + 1, length)
    strings = strings.select("id", "text_hash", "open", (F.col("base") + F.col("at")).alias("start"), F.xxhash64(string).alias("a"), F.xxhash64(F.lit(1), string).alias("b"))
    twice = strings.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").select("a", "b")
    counted = strings.where("open").join(twice, ["a", "b"]).select("id", "text_hash", "start", (F.col("start") + length).alias("stop"))

    every = again.unionByName(alone).unionByName(counted)
    return every.groupBy(F.col("id").alias("doc_id"), "text_hash").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """For every row of docs (doc_id, text) what the spans leave: doc_id, n_bytes,
    n_removed, n_spans (removed runs) and kept, as bytes, since a span may cut a
    character.  A null text is an empty one."""
    rows = keyed(docs).join(spans, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash")), "left")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for doc_id, text, own in zip(*(batch.column(c).to_pylist() for c in ("own_id", "text", "spans")), strict=True):
            kept, runs, end = [], 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in own or ()):
                if start > end or not runs:
                    kept.append(text[end:start])
                    runs += 1
                end = max(end, stop)
            kept = b"".join((*kept, text[end:]))
            out.append((doc_id, len(text), len(text) - len(kept), runs, kept))
        kinds = (*[pa.int64()] * 4, pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_batches(rows.select("own_id", "text", "spans"), cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that
    occur twice: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    docs = table(spark, data_dir, "documents")
    left = without_spans(docs, repeated_spans(docs))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
