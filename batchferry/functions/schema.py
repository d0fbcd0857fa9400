"""Schema handling for Arrow streams: reading a dataset's declared column list,
checking a stream's columns against it, and normalising Arrow types that Spark
cannot take as they are."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

# Arrow types for the SQL type names used in declared dataset schemas.
SQL_TO_ARROW = {
    "BOOLEAN": pa.bool_(),
    "TINYINT": pa.int8(),
    "BYTE": pa.int8(),
    "SMALLINT": pa.int16(),
    "SHORT": pa.int16(),
    "INT": pa.int32(),
    "INTEGER": pa.int32(),
    "BIGINT": pa.int64(),
    "LONG": pa.int64(),
    "FLOAT": pa.float32(),
    "REAL": pa.float32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
    "TIMESTAMP_LTZ": pa.timestamp("us", tz="UTC"),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def split_ddl(ddl: str) -> list[tuple[str, str]]:
    """Split a flat column list such as 'a BIGINT, b DOUBLE' into (name, type)."""
    cols = []
    depth = 0
    start = 0
    parts = []
    for i, ch in enumerate(ddl):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(ddl[start:i])
            start = i + 1
    parts.append(ddl[start:])
    for part in parts:
        part = part.strip()
        if not part:
            continue
        name, _, typ = part.partition(" ")
        cols.append((name.strip("`"), typ.strip().upper()))
    return cols


def declared_schema(ddl: str) -> pa.Schema:
    """Arrow schema of a flat declared column list."""
    fields = []
    for name, typ in split_ddl(ddl):
        base = typ.split("(")[0]
        if base == "DECIMAL":
            p, s = typ[typ.index("(") + 1 : typ.index(")")].split(",")
            fields.append(pa.field(name, pa.decimal128(int(p), int(s))))
        elif base in SQL_TO_ARROW:
            fields.append(pa.field(name, SQL_TO_ARROW[base]))
        else:
            raise ValueError(f"unsupported declared type {typ!r} for column {name!r}")
    return pa.schema(fields)


def widens_to(actual: pa.DataType, declared: pa.DataType) -> bool:
    """True when a stream column of type `actual` can be read as `declared`.

    Equal types pass; int32 widens to int64; dictionary-encoded strings are
    read as strings; any timestamp with a zone is a TIMESTAMP and one without
    is a TIMESTAMP_NTZ.
    """
    if actual.equals(declared):
        return True
    if pa.types.is_int32(actual) and pa.types.is_int64(declared):
        return True
    if pa.types.is_dictionary(actual) and pa.types.is_string(declared):
        return pa.types.is_string(actual.value_type) or pa.types.is_large_string(actual.value_type)
    if pa.types.is_large_string(actual) and pa.types.is_string(declared):
        return True
    if pa.types.is_timestamp(actual) and pa.types.is_timestamp(declared):
        return (actual.tz is None) == (declared.tz is None)
    return False


def matches_declared(schema: pa.Schema, declared: pa.Schema) -> bool:
    """Columns matched by name, in any order, are exactly the declared ones."""
    names = schema.names
    if len(set(names)) != len(names) or set(names) != set(declared.names):
        return False
    return all(widens_to(schema.field(f.name).type, f.type) for f in declared)


def conform(batch: pa.RecordBatch, target: pa.Schema) -> pa.RecordBatch:
    """Select the target's columns by name and cast them safely to its types."""
    arrays = []
    for f in target:
        col = batch.column(batch.schema.get_field_index(f.name))
        if pa.types.is_dictionary(col.type):
            col = col.dictionary_decode()
        if not col.type.equals(f.type):
            col = pc.cast(col, f.type, safe=True)
        arrays.append(col)
    return pa.RecordBatch.from_arrays(arrays, schema=target)


def spark_compatible_type(t: pa.DataType) -> pa.DataType:
    """An Arrow type Spark accepts for a column of type t (see normalise)."""
    if pa.types.is_dictionary(t):
        return spark_compatible_type(t.value_type)
    if pa.types.is_large_string(t):
        return pa.string()
    if pa.types.is_large_binary(t):
        return pa.binary()
    if pa.types.is_uint8(t):
        return pa.int16()
    if pa.types.is_uint16(t):
        return pa.int32()
    if pa.types.is_uint32(t):
        return pa.int64()
    if pa.types.is_uint64(t):
        return pa.decimal128(20, 0)
    if pa.types.is_float16(t):
        return pa.float32()
    if pa.types.is_date64(t):
        return pa.date32()
    if pa.types.is_timestamp(t):
        return pa.timestamp("us", tz=("UTC" if t.tz is not None else None))
    if pa.types.is_fixed_size_list(t) or pa.types.is_large_list(t) or pa.types.is_list(t):
        item = t.value_field
        return pa.list_(pa.field(item.name, spark_compatible_type(item.type), item.nullable))
    if pa.types.is_struct(t):
        return pa.struct([pa.field(f.name, spark_compatible_type(f.type), f.nullable) for f in t])
    if pa.types.is_map(t):
        item = t.item_field
        return pa.map_(
            pa.field(t.key_field.name, spark_compatible_type(t.key_type), False),
            pa.field(item.name, spark_compatible_type(item.type), item.nullable),
        )
    return t


def spark_compatible_schema(schema: pa.Schema) -> pa.Schema:
    return pa.schema([pa.field(f.name, spark_compatible_type(f.type), f.nullable) for f in schema])


def normalise(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cast a batch from any producer to types Spark reads, never losing data.

    Dictionaries are decoded, fixed-size lists become lists, unsigned integers
    and half floats widen, nanosecond timestamps become microseconds (an error
    if that would drop digits).
    """
    target = spark_compatible_schema(batch.schema)
    if target.equals(batch.schema):
        return batch
    arrays = []
    for col, f in zip(batch.columns, target):
        if pa.types.is_dictionary(col.type):
            col = col.dictionary_decode()
        if not col.type.equals(f.type):
            col = pc.cast(col, f.type, safe=True)
        arrays.append(col)
    return pa.RecordBatch.from_arrays(arrays, schema=target)


def spark_struct(ddl: str):
    """A Spark StructType for a flat column list, built without a session
    (so it can be a module constant).  Supports the simple types used by the
    service's tables and array<...> of them."""
    from pyspark.sql import types as T

    simple = {
        "BOOLEAN": T.BooleanType(),
        "INT": T.IntegerType(),
        "INTEGER": T.IntegerType(),
        "BIGINT": T.LongType(),
        "DOUBLE": T.DoubleType(),
        "FLOAT": T.FloatType(),
        "STRING": T.StringType(),
        "BINARY": T.BinaryType(),
        "DATE": T.DateType(),
        "TIMESTAMP": T.TimestampType(),
        "TIMESTAMP_NTZ": T.TimestampNTZType(),
    }

    def to_type(typ: str):
        if typ.startswith("ARRAY<") and typ.endswith(">"):
            return T.ArrayType(to_type(typ[6:-1].strip()))
        return simple[typ]

    return T.StructType([T.StructField(name, to_type(typ)) for name, typ in split_ddl(ddl)])
