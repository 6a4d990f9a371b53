"""Publish clean events to topics, keyed by session ID so that a session's events share a partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, json_tuple

from furrowlake.functions.times import parse_instant
from furrowlake.ingest.ingestor import Ingestor
from furrowlake.ingest.messages import (
    CONTENT_TYPE_HEADER,
    to_avro_messages,
    get_header_text,
    to_json_messages,
)
from furrowlake.ingest.spec import load_packaged_flow
from furrowlake.operators.quality import filter_valid_rows, filter_invalid_rows
from furrowlake.silver.events import (
    CLEAN_EVENTS_SQL,
    EVENT_FIELDS,
    read_exported_events,
)
from furrowlake.sources.brokers import MessageSink, TableBroker
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import Table

JSON_TOPIC = "sensors-json"
AVRO_TOPIC = "sensors-avro"

# The Avro schema has no nullable fields.
AVRO_RULES = {f"has_{name}": f"{name} IS NOT NULL" for name in EVENT_FIELDS}


def send_as_json(events_df: DataFrame, sink: MessageSink) -> None:
    """Publish all events as JSON. JSON supports nulls, so no events are rejected."""
    sink.send(to_json_messages(events_df, JSON_TOPIC, "session_id", EVENT_FIELDS))


def send_as_avro(events_df: DataFrame, sink: MessageSink, rejects_table: Table) -> None:
    """Publish events that fit the Avro schema, and append the rest to ``rejects_table`` with their failed rules."""
    messages_df = to_avro_messages(
        filter_valid_rows(events_df, AVRO_RULES), AVRO_TOPIC, "session_id", EVENT_FIELDS
    )
    rejected_df = filter_invalid_rows(events_df, AVRO_RULES, reasons="failed_rules")
    # Write rejected rows first: if the write fails, the job can be retried without publishing duplicates.
    rejects_table.declare(rejected_df.schema).append(rejected_df)
    sink.send(messages_df)


def _outgoing_table(lake: Lakehouse) -> TableBroker:
    return TableBroker(lake.silver.table("outgoing_messages"))


def _sent(outbox: TableBroker) -> DataFrame:
    content_type = get_header_text("headers", CONTENT_TYPE_HEADER).alias("content_type")
    return outbox.read().select(
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        content_type,
    )


def publish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clean events as JSON to an outbox table, and return the messages with their event ID and timestamp."""
    outbox = _outgoing_table(Lakehouse.scratch(spark))
    send_as_json(read_exported_events(spark, data_dir), outbox)
    payload_fields = json_tuple(col("msg_value").cast("string"), "event_id", "event_ts")
    return _sent(outbox).select("*", payload_fields.alias("event_id", "event_ts"))


def publish_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clean events with no null fields as unframed Avro records to an outbox table, and return the messages."""
    lake = Lakehouse.scratch(spark)
    outbox = _outgoing_table(lake)
    send_as_avro(
        read_exported_events(spark, data_dir),
        outbox,
        lake.silver.table("outgoing_rejects"),
    )
    return _sent(outbox)


def topic_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events as JSON and Avro, consume both topics into bronze, and summarise the decoded messages."""
    lake = Lakehouse.scratch(spark)
    events_df = read_exported_events(spark, data_dir)
    broker = _outgoing_table(lake)
    send_as_json(events_df, broker)
    send_as_avro(events_df, broker, lake.silver.table("outgoing_rejects"))

    ingestor = Ingestor.into(lake, broker=broker)
    table_names = ("sensors_json_raw", "sensors_avro_raw")
    ingestor.run([load_packaged_flow("topics", name) for name in table_names])
    columns = (
        col("_topic").alias("topic"),
        "event_type",
        "session_id",
        parse_instant("event_ts").alias("event_ts"),
    )
    json_df, avro_df = (ingestor.read(name).select(*columns) for name in table_names)
    return (
        json_df.unionByName(avro_df)
        .groupBy("topic", "event_type")
        .agg(
            count("*").alias("messages"),
            count_distinct("session_id").alias("sessions"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )


PUBLISHED_TOTALS_SQL = f"""
SELECT topic, event_type, count(*) AS messages, count(DISTINCT session_id) AS sessions,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM (SELECT *, '{JSON_TOPIC}' AS topic FROM ({CLEAN_EVENTS_SQL})
      UNION ALL
      SELECT *, '{AVRO_TOPIC}' FROM ({CLEAN_EVENTS_SQL}) WHERE COLUMNS(*) IS NOT NULL)
GROUP BY ALL
"""
