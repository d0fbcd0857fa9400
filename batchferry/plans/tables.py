"""Loading the service's tables and the SQL statements kept beside the jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from batchferry.session import prepare

HERE = os.path.dirname(os.path.abspath(__file__))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the service, stored as <data_dir>/<name>.parquet."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sql_text(name: str) -> str:
    """The SQL statement stored as <name>.sql beside the job that computes it."""
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def sql_names() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(HERE) if n.endswith(".sql"))
