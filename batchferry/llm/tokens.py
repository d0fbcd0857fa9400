"""Counting the tokens of each document in flat token files.

A flat token file is nothing but token ids of fixed width, little-endian, every
document followed by a separator id; there is no index.  Files are read in
blocks of fixed size, wherever documents begin or end, and each block is
searched for separators in one vector operation.  A prefix scan over the blocks
then tells how many documents came before a block and where its first one began.

write_tokens() makes such files from texts, with a public vocabulary.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchferry.llm.common import map_batches, settled, table
from batchferry.session import prepare, work_dir
from batchferry.sources.store import open_location

#: Bytes of a block.
BLOCK_BYTES = 1 << 24
#: Where the vocabulary lets a text be split before its pieces are merged, and the id that ends a document.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = 50256


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """path and n_bytes of the files in a folder (a path or URI that all executors reach)."""
    store, root = open_location(folder)
    found = [(f.path, f.size) for f in store.get_file_info(pafs.FileSelector(root)) if f.type == pafs.FileType.File]
    return prepare(spark).createDataFrame(found, "path string, n_bytes long")


def document_tokens(files: DataFrame, location: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """path, document (its number in the file, from 0), start (in tokens),
    n_tokens (without the separator) and ended for every document of the files
    (path, n_bytes) on the file system of location.

    width is 2 or 4 bytes.  Tokens after the last separator are a document that
    hasn't ended; empty files hold none, and two separators in a row enclose one
    of 0 tokens.  A size that isn't a multiple of width is an error.
    """
    if width not in (2, 4) or block_bytes % width:
        raise ValueError("width must be 2 or 4, and divide block_bytes")
    broken = F.raise_error(F.concat(F.lit("not a whole number of tokens: "), "path"))
    size = F.when(F.col("n_bytes") % width == 0, F.col("n_bytes")).otherwise(broken.cast("long"))
    blocks = files.where("n_bytes > 0").distinct().select("path", F.explode(F.sequence(F.lit(0).cast("long"), size - 1, F.lit(block_bytes).cast("long"))).alias("offset"))

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        store, ends, counts = open_location(location)[0], [], []
        for path, offset in zip(batch.column("path").to_pylist(), batch.column("offset").to_pylist(), strict=True):
            with store.open_input_file(path) as file:
                ids = np.frombuffer(file.read_at(block_bytes, offset), f"<u{width}")
            ends.append(np.flatnonzero(ids == separator) + offset // width)
            counts.append(offset // width + len(ids))
        return pa.RecordBatch.from_arrays([batch.column("path"), batch.column("offset"), pa.array(ends, pa.list_(pa.int64())), pa.array(counts, pa.int64())], ["path", "offset", "ends", "upto"])

    spread = blocks.repartition("path", "offset")
    found = settled(map_batches(spread, search, "path string, offset long, ends array<long>, upto long"))
    earlier = Window.partitionBy("path").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    facts = found.select("path", "offset", "upto", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    whole = Window.partitionBy("path")
    scanned = facts.select("path", "offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("open"), F.sum("n").over(whole).alias("documents"), (F.coalesce(F.max("last").over(whole), F.lit(-1)) + 1).alias("rest"), F.max("upto").over(whole).alias("size"))
    ended = found.join(scanned, ["path", "offset"]).select("path", "before", "open", "ends", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("open")).otherwise(F.get("ends", F.col("k") - 1) + 1)
    ended = ended.select("path", (F.col("before") + F.col("k")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"), F.lit(True).alias("ended"))
    rest = scanned.where("offset = 0 and rest < size").select("path", F.col("documents").alias("document"), F.col("rest").alias("start"), (F.col("size") - F.col("rest")).alias("n_tokens"), F.lit(False).alias("ended"))
    return ended.unionByName(rest)


def write_tokens(docs: DataFrame, folder: str, ranks_file: str) -> DataFrame:
    """Write the tokens of docs (doc_id, text) to flat files of two-byte ids in
    folder, one for each task, and tell where each document is: path, document
    and doc_id.  A null text has no tokens.  Files of failed attempts may stay in
    the folder, but aren't named.  ranks_file: the vocabulary, lines of a token in
    base64 and its id."""
    with open(ranks_file, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})
    store, root = open_location(folder)
    store.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("flat", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        store, root = open_location(folder)
        path, n = f"{root}/{uuid.uuid4().hex}.bin", 0
        with store.open_output_stream(path) as file:
            for batch in batches:
                for text in batch.column("text").to_pylist():
                    file.write(np.array([*encoding.encode_ordinary(text or ""), SEPARATOR], "<u2").tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(batch)), pa.array(range(n, n + len(batch)), pa.int64()), batch.column("doc_id")], ["path", "document", "doc_id"])
                n += len(batch)

    return settled(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(write, "path string, document long, doc_id long"))


def count_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to flat token files and count each one's tokens there:
    doc_id, n_tokens.  tokenizer_dir: by default what TOKENIZER_DIR names."""
    folder = work_dir(spark, "tokens")
    ranks_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    written = write_tokens(table(spark, data_dir, "documents"), folder, ranks_file)

    def sizes(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = open_location(folder)[0].get_file_info(batch.column("path").to_pylist())
        return pa.RecordBatch.from_arrays([batch.column("path"), pa.array([f.size for f in found], pa.int64())], ["path", "n_bytes"])

    files = map_batches(written.select("path").distinct(), sizes, "path string, n_bytes long")
    return written.join(document_tokens(files, folder, SEPARATOR), ["path", "document"]).select("doc_id", "n_tokens")
