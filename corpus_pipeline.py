"""From raw documents to a mixed training set, in five stages.

Each stage takes (spark, docs, data_dir) and returns what goes on; run() writes
every result as Parquet in the session's shared folder and reads it again, so a
lost executor never costs more than the current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchferry.llm import decontaminate, lines, mixing, simhash, toxicity
from batchferry.llm.common import table
from batchferry.session import work_dir


def packed(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns in `rest`, so that no column that
    an operator adds meets one of the same name."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("rest"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col(f"rest.`{c}`") for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on all labels, doesn't reject.
    Null and empty texts are scored as texts without any n-gram."""
    model = toxicity.train(docs, table(spark, data_dir, "labels"))
    scored = toxicity.with_scores(packed(docs), model)
    return unpacked(scored.where(F.col("score") < toxicity.THRESHOLD), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; n_chars
    is counted anew.  Null texts stay null, and a document that loses all its
    lines stays with an empty text.  Repeated rows count as one document."""
    kept = unpacked(lines.with_kept_lines(packed(docs), lines.line_bitmaps(docs)), docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates.  Texts without words,
    null ones too, are duplicates of each other; rows without an id all stay."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that cover no benchmark item.  Null and empty texts cover none."""
    return decontaminate.without_leaks(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training blocks with the sources mixed to their target weights.  Documents
    without words give nothing, and repeated rows count once."""
    return mixing.mixed_blocks(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents below data_dir."""
    docs, folder = table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
