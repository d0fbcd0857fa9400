"""Table functions that make payloads readable from SQL.

After register(), any query of the session can decode the payloads it selects:

    SELECT dataset_id, count(*)
    FROM decode_payloads(TABLE(SELECT * FROM received WHERE received_at > '2026-03-20'))
    GROUP BY dataset_id

The payloads are parsed batch by batch where their rows lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udtf

from batchferry.functions.schema import conform, declared_schema
from batchferry.operators.payloads import VALID, classify, schema_cache
from batchferry.session import prepare

KEYS = "upload_id bigint, batch_index int, payload_id bigint"
ROWS = "rec_id BIGINT, label BIGINT, data DOUBLE, ts TIMESTAMP"


class DecodePayloads:
    """The rows of valid payloads, each with its payload's keys.

    The table argument has the columns of KEYS, payload and schema_ddl, the
    columns that the payload must have; others are ignored.  Null, broken and
    off-schema payloads, and those without a schema_ddl, give no rows."""

    def eval(self, received: pa.RecordBatch) -> Iterator[pa.Table]:
        declared_of, target = schema_cache(), declared_schema(f"{KEYS}, {ROWS}")
        for row in received.select(["upload_id", "batch_index", "payload_id", "payload", "schema_ddl"]).to_pylist():
            ddl = row.pop("schema_ddl")
            status, parsed = classify(row.pop("payload"), ddl, declared_of)
            if ddl is None or status != VALID:
                continue
            for batch in parsed[1]:
                found = conform(batch, declared_of(ddl))
                columns = {name: found.column(name) for name in found.schema.names} | {k: pa.repeat(v, len(batch)) for k, v in row.items()}
                yield pa.table([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(len(batch), f.type) for f in target], schema=target)


def register(spark: SparkSession) -> None:
    """Make decode_payloads() known to the session's SQL."""
    spark.udtf.register("decode_payloads", arrow_udtf(DecodePayloads, returnType=f"{KEYS}, {ROWS}"))
    prepare(spark)
