"""Removing lines that many documents share, or that appeared before.

Lines are compared by 128 bits of hash, never by text, so only small rows are
shuffled.  The hashes are range-partitioned and sorted by document and position;
a streaming pass over that order marks each document's first line with a key.
Hot lines are spread: every key is cut into slices by document, and the slices'
counts are added up afterwards.

What comes back is one sparse bitmap of kept lines for each document, to be
applied to the texts by with_kept_lines().  Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchferry.llm.common import BLANKS, settled, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Each key's lines are spread over so many slices, by document.
SLICES = 64


def lines_of(text: str) -> Column:
    """The lines of a text column; a null or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What two lines must share to be equal: blanks at both ends and the case of A-Z don't count."""
    bare = F.btrim(line, F.lit(BLANKS))
    # Pure ASCII takes the faster function, which gives the same there.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def line_bitmaps(docs: DataFrame, min_documents: int = 10, min_length: int = 1, keep_first: bool = False) -> DataFrame:
    """Which lines of docs (doc_id, text) stay, for documents that lose any.

    A line goes if its key has min_length characters or more and stands in at
    least min_documents documents.  With keep_first its first occurrence, by
    doc_id and position, stays.  Rows with equal doc_id and text are one document.

    Returns doc_id, text_hash and kept, a map from word number to 64 bits: line
    64 * w + b stays if bit b of word w is set.  Words that lose nothing are
    left out.
    """
    keys = F.transform(lines_of("text"), lambda line: F.transform(F.array(line_key(line)), lambda k: F.when(F.char_length(k) >= min_length, F.struct(F.xxhash64(k).alias("a"), F.xxhash64(F.lit(1), k).alias("b"))))[0])
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), F.posexplode(keys).alias("pos", "key")).where("key is not null")
    rows = settled(rows.select("id", "text_hash", "pos", "key.a", "key.b", F.pmod(F.xxhash64("id", "text_hash"), F.lit(SLICES)).cast("int").alias("slice")))

    # The window runs on the range partitions and their order as they are.
    key = ["a", "b", "slice"]
    in_order = Window.partitionBy(*key).orderBy("id", "text_hash", "pos")
    before = F.lag(F.struct("id", "text_hash")).over(in_order)
    streamed = rows.repartitionByRange(*key).withColumn("first", before.isNull() | ~before.eqNullSafe(F.struct("id", "text_hash")))
    found = streamed.where("first").groupBy("a", "b").agg(F.count("*").alias("documents"), F.min(F.struct("id", "text_hash", "pos")).alias("earliest"))
    # Settled, both sides of the join are plain tables, whose hot keys Spark can split.
    shared = settled(found.where(F.col("documents") >= min_documents))

    gone = rows.join(shared, ["a", "b"])
    if keep_first:
        gone = gone.where(~F.struct("id", "text_hash", "pos").eqNullSafe(F.col("earliest")))
    bits = gone.groupBy("id", "text_hash", F.shiftright("pos", 6).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % 64)).alias("gone"))
    return bits.groupBy(F.col("id").alias("doc_id"), "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("gone")))).alias("kept"))


def with_kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """docs with n_lines, n_dropped and text without its dropped lines (null
    stays null only if nothing was dropped).  Other columns stay; those named
    n_lines or n_dropped are replaced."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    marks = bitmaps.select(F.struct("*").alias("mark"))
    both = row.join(marks, F.col("row.doc_id").eqNullSafe(F.col("mark.doc_id")) & (F.xxhash64("row.text") == F.col("mark.text_hash")), "left")
    lines = lines_of("row.text")
    # The map becomes an array once, so that each line costs one look.
    words = F.transform(F.sequence(F.lit(0), F.shiftright(F.size(lines) - 1, 6)), lambda w: F.coalesce(F.element_at("mark.kept", w), F.lit(-1).cast("long")))
    stays = F.transform(F.array(words), lambda kept: F.filter(lines, lambda _, i: F.call_function("getbit", F.get(kept, F.shiftright(i, 6)), i % 64) == 1))[0]
    left = both.select("row", F.size(lines).alias("n_lines"), F.when(F.col("mark").isNotNull(), stays).alias("stays"))
    columns = [F.when(F.col("stays").isNull(), F.col("row.text")).otherwise(F.array_join("stays", "\n")).alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return left.select(*columns, "n_lines", F.when(F.col("stays").isNull(), 0).otherwise(F.col("n_lines") - F.size("stays")).alias("n_dropped"))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more
    documents share: doc_id, n_lines, n_dropped, kept_sha256."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    kept = with_kept_lines(docs, line_bitmaps(docs))
    return kept.select("doc_id", F.col("n_lines").cast("long").alias("n_lines"), F.col("n_dropped").cast("long").alias("n_dropped"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
