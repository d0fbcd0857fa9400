"""Writing a dataset in named parts, so that a stopped write can be taken up again.

Every row belongs to a part.  A finished part leaves a marker next to the
dataset's streams, and a later call with the same write id sends only the parts
without one.  Readers see the write when all of its parts are there.
"""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from batchferry.functions.schema import conform
from batchferry.session import prepare
from batchferry.sources.arrowstream import unsupported_fields
from batchferry.sources.store import DatasetStore, StreamEntry


def _folder(store: DatasetStore, descriptor: str, write_id: str) -> str:
    return f"{store.dataset_dir(descriptor)}/_parts/{write_id}"


def _record(store: DatasetStore, path: str, doc: dict) -> None:
    """Write a small file whole or not at all."""
    pending = f"{path.rsplit('/', 1)[0]}/.pending-{uuid.uuid4().hex}"
    with store.fs.open_output_stream(pending) as out:
        out.write(json.dumps(doc).encode())
    store.fs.move(pending, path)


def attempts(location: str, descriptor: str, write_id: str) -> dict[int, int]:
    """How often each part of a write was begun."""
    store = DatasetStore(location)
    found = store.fs.get_file_info(pafs.FileSelector(_folder(store, descriptor, write_id), allow_not_found=True))
    begun = [f.base_name.split("-")[1:] for f in found if f.base_name.startswith("begun-")]
    return {int(part): max(int(n) for p, n in begun if p == part) for part in {p for p, _ in begun}}


def put_parts(df: DataFrame, location: str, descriptor: str, part: str, write_id: str, max_rows: int = 10000) -> list[int]:
    """Write df under descriptor as one stream for each value (0 or more) of the
    whole-number column `part`, which isn't stored, and return the parts sent.

    Call it again with the same write_id and the same rows after a failure:
    finished parts are not sent again, and every attempt at a part is logged
    with its number.  A write that is already whole sends nothing.
    """
    stored = df.drop(part)
    if bad := unsupported_fields(stored.schema):
        raise TypeError(f"column types not supported in Arrow streams: {', '.join(bad)}")
    spark, store = prepare(df.sparkSession), DatasetStore(location)
    if store.has_write(descriptor, write_id):
        return []
    folder, schema = _folder(store, descriptor, write_id), to_arrow_schema(stored.schema, timestamp_utc=True)
    store.fs.create_dir(folder, recursive=True)

    def done() -> list[str]:
        return [f.path for f in store.fs.get_file_info(pafs.FileSelector(folder)) if f.base_name.startswith("done-")]

    finished = spark.createDataFrame([(int(p.rsplit("-", 1)[1]),) for p in done()], "_part long")
    begun = attempts(location, descriptor, write_id)

    def send(batches):
        own, context = DatasetStore(location), TaskContext.get()
        current = stream = None

        def finish():
            entry = stream.close()
            entry.partition_id = current
            _record(own, f"{folder}/done-{current}", entry.__dict__)
            return pa.RecordBatch.from_pydict({"part": pa.array([current], pa.int64())})

        for batch in batches:
            parts = batch.column("_part")
            for number in pc.unique(parts).to_pylist():
                if number != current:
                    if stream is not None:
                        yield finish()
                    current, stream = number, None
                    # A retried task may have finished this part before it failed.
                    if own.fs.get_file_info(f"{folder}/done-{number}").type == pafs.FileType.NotFound:
                        attempt = begun.get(number, 0) + context.attemptNumber() + 1
                        _record(own, f"{folder}/begun-{number}-{attempt}", {})
                        stream = own.open_stream(own.new_stream_path(descriptor, write_id, number, attempt), schema, max_rows)
                if stream is not None:
                    rows = batch.filter(pc.equal(parts, number))
                    stream.push(conform(rows.select(schema.names), schema))
        if stream is not None:
            yield finish()

    rows = df.withColumnRenamed(part, "_part").withColumn("_part", F.col("_part").cast("long"))
    checked = F.when(F.col("_part") >= 0, F.col("_part")).otherwise(F.raise_error(F.lit("every row needs a part of 0 or more")).cast("long"))
    left = rows.withColumn("_part", checked).join(finished, "_part", "left_anti")
    sent = left.repartition("_part").sortWithinPartitions("_part").mapInArrow(send, "part long").collect()

    entries = []
    for path in done():
        with store.fs.open_input_stream(path) as file:
            entries.append(StreamEntry(**json.loads(file.read())))
    store.publish(descriptor, write_id, "append", schema, entries)
    return sorted(r.part for r in sent)
