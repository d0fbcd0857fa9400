"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchferry.session import checkpoint_root, prepare, work_dir

#: The characters that separate words: space, tab, newline, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
#: One word: a run of anything else.
WORD = "[^\\x20\\x09-\\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the tables below data_dir, with this package on the executors."""
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """df written to the session's shared checkpoint folder and read from there,
    so that later steps neither recompute it nor lose it with an executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """As settled(), but as a compressed table, for many rows."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_bytes(text: str) -> Column:
    """A text column as UTF-8 bytes, null as no bytes."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """function over every Arrow batch of df; batches without a result are skipped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := function(batch)) is not None:
                yield out

    return df.mapInArrow(run, schema)
