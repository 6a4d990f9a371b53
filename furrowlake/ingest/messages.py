"""Serialize and deserialize Kafka messages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    try_element_at,
)
from pyspark.sql.types import StructType, TimestampType

from furrowlake.functions.avro import (
    decode_record,
    encode_string_record,
    strip_schema_id_prefix,
)
from furrowlake.functions.columns import column
from furrowlake.functions.times import format_instant
from furrowlake.ingest.spec import TopicSource
from furrowlake.operators.json_rows import expand_json_fields

CONTENT_TYPE_HEADER = "content-type"
RELAYED_FROM_HEADER = "relayed-from"


def unwrap_envelope(envelope_df: DataFrame, source: TopicSource) -> DataFrame:
    """Prefix the envelope columns with an underscore and prepare the payload in ``_value`` for decoding."""
    df = envelope_df.toDF(*(f"_{name}" for name in envelope_df.columns))
    if source.messages == "json":
        return df.withColumn("_value", make_valid_utf8(F.col("_value").cast("string")))
    return (
        df.withColumn("_value", strip_schema_id_prefix(F.col("_value")))
        if source.framed
        else df
    )


def decode(df: DataFrame, source: TopicSource) -> DataFrame:
    """Add the fields of each unwrapped payload as columns. All fields are null if decoding fails."""
    if source.messages == "json":
        return expand_json_fields(df, "_value", StructType.fromDDL(source.schema))
    record = decode_record(df.sparkSession, F.col("_value"), source.schema)
    return df.withColumn("_record", record).select(*df.columns, "_record.*")


def get_header_text(headers_col: str, key: str) -> Column:
    """Return the value of the last header named ``key`` as a string."""
    last_header = try_element_at(
        F.filter(headers_col, lambda header: header["key"] == key), lit(-1)
    )
    return make_valid_utf8(last_header["value"].cast("string"))


def _with_iso_times(df: DataFrame) -> DataFrame:
    timestamp_cols = [
        field.name for field in df.schema if field.dataType == TimestampType()
    ]
    return df.withColumns(
        {name: format_instant(column(name)) for name in timestamp_cols}
    )


def _build_messages(
    df: DataFrame,
    topic: str,
    key_col: str,
    value: Column,
    headers: Mapping[str, Column],
) -> DataFrame:
    entries = (
        struct(lit(name).alias("key"), col.cast("binary").alias("value"))
        for name, col in headers.items()
    )
    return _with_iso_times(df).select(
        column(key_col).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        lit(topic).alias("topic"),
        array(*entries).alias("headers"),
    )


def to_json_messages(
    df: DataFrame,
    topic: str,
    key_col: str,
    fields: Sequence[str],
    headers: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Serialize each row's ``fields`` as a UTF-8 JSON message, with explicit nulls and ISO 8601 timestamps."""
    value = to_json(struct(*map(column, fields)), {"ignoreNullFields": "false"})
    return _build_messages(
        df,
        topic,
        key_col,
        value,
        {CONTENT_TYPE_HEADER: lit("application/json"), **(headers or {})},
    )


def to_avro_messages(
    df: DataFrame, topic: str, key_col: str, fields: Sequence[str]
) -> DataFrame:
    """Serialize each row as an unframed Avro record of strings. ``fields`` must be non-null strings or timestamps."""
    return _build_messages(
        df,
        topic,
        key_col,
        encode_string_record(*fields),
        {CONTENT_TYPE_HEADER: lit("avro/binary")},
    )


def to_relay_messages(
    decoded_df: DataFrame, topic: str, fields: Sequence[str]
) -> DataFrame:
    """Serialize decoded messages as JSON for another topic, with the source ``topic/partition/offset`` in a header.

    Relays provide at-least-once delivery, and the header lets consumers deduplicate.
    """
    origin = concat_ws("/", "_topic", "_partition", "_offset")
    return to_json_messages(
        decoded_df, topic, "_key", fields, {RELAYED_FROM_HEADER: origin}
    )
