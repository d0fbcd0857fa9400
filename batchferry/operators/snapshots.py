"""Parquet tables whose whole content is replaced in one step.

Every new content is written by Spark to a folder of its own below the table's
folder.  A small pointer file then names it; it is replaced by an atomic rename,
so readers see the old content or the new one, and a job that fails changes
nothing.  Earlier contents are left in place for those who still read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchferry.sources.store import open_location

POINTER = "_CURRENT"


def point_to(target: str, name: str) -> None:
    """Makes the subfolder `name` the current content of the folder target."""
    fs, root = open_location(target)
    fs.create_dir(root, recursive=True)
    pending = f"{root}/.pending-{uuid.uuid4().hex}"
    with fs.open_output_stream(pending) as out:
        out.write(name.encode())
    fs.move(pending, f"{root}/{POINTER}")


def current_folder(target: str) -> str | None:
    fs, root = open_location(target)
    if fs.get_file_info(f"{root}/{POINTER}").type.name == "NotFound":
        return None
    with fs.open_input_stream(f"{root}/{POINTER}") as file:
        return f"{target.rstrip('/')}/{file.read().decode()}"


def replace(rows: DataFrame, target: str) -> None:
    """Makes rows the content of the table at target; they may be read from it."""
    name = uuid.uuid4().hex
    rows.write.parquet(f"{target.rstrip('/')}/{name}")
    point_to(target, name)


def current(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """The table at target.  With a schema, a missing table is an empty one."""
    folder = current_folder(target)
    if folder is None:
        if schema is None:
            raise FileNotFoundError(f"no table at {target}")
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(folder)
