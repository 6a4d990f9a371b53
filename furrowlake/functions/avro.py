"""Encode and decode Avro payload columns. Decoding uses spark-avro if available and falls back to an Arrow UDF."""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    concat,
    lit,
    octet_length,
    shiftright,
    substr,
    when,
)
from pyspark.sql.avro.functions import from_avro
from pyspark.sql.types import StructType

from furrowlake.functions.avro_records import compile_schema, read_blocks
from furrowlake.functions.columns import column

# Schema registry wire format header: a magic byte followed by a four-byte schema ID.
SCHEMA_ID_PREFIX_BYTES = 5

# Enough varint bytes to encode the length of any Spark string.
_MAX_LENGTH_BYTES = 5


def has_spark_avro(spark: SparkSession) -> bool:
    """Return whether the spark-avro package is on the session's classpath."""
    class_loader = spark._jvm.Thread.currentThread().getContextClassLoader()
    return (
        class_loader.getResource("org/apache/spark/sql/avro/AvroDataToCatalyst.class")
        is not None
    )


def strip_schema_id_prefix(payload: Column) -> Column:
    """Remove the schema ID prefix from the payload without validating it."""
    return substr(payload, lit(SCHEMA_ID_PREFIX_BYTES + 1))


def decode_record(spark: SparkSession, payload: Column, schema: str) -> Column:
    """Decode a headerless Avro record into a struct. Its fields are null if the payload is null or malformed."""
    if has_spark_avro(spark):
        return from_avro(payload, schema, {"mode": "PERMISSIVE"})
    parsed_schema = json.loads(schema)
    record_type, _ = compile_schema(parsed_schema)
    if not isinstance(record_type, StructType):
        raise ValueError("The Avro schema of a message must be a record.")

    @arrow_udf(record_type)
    def decode_batch(payloads: pa.Array) -> pa.Array:
        return read_blocks(parsed_schema, np.ones(len(payloads), int), payloads)

    return decode_batch(payload)


def _encode_varint(number: Column, max_bytes: int = _MAX_LENGTH_BYTES) -> Column:
    """Encode a non-negative integer as a little-endian base-128 varint."""

    def to_byte(value: Column) -> Column:
        return substr(lit(bytes(range(256))), value.cast("int") + 1, lit(1))

    if max_bytes == 1:
        return to_byte(number)
    encoded = concat(
        to_byte(number.bitwiseAND(0x7F) + 0x80),
        _encode_varint(shiftright(number, 7), max_bytes - 1),
    )
    return when(number < 0x80, to_byte(number)).otherwise(encoded)


def encode_string_record(*fields: str | Column) -> Column:
    """Encode non-nullable strings as a headerless Avro record in the JVM. Return null if any field is null."""

    def append_field(record: Column, text: Column) -> Column:
        return concat(
            record,
            _encode_varint(octet_length(text).cast("bigint") * 2),
            text.cast("binary"),
        )

    return aggregate(array(*map(column, fields)), lit(b""), append_field)
