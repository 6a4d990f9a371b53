"""Ingest topics from the message archive into bronze tables using the packaged ``topics`` spec."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit, zeroifnull

from furrowlake.ingest.ingestor import Ingestor
from furrowlake.ingest.messages import CONTENT_TYPE_HEADER, get_header_text
from furrowlake.ingest.spec import FlowSpec, load_packaged_flow
from furrowlake.sources.brokers import Broker, create_archive_broker
from furrowlake.storage.lakehouse import Lakehouse

POSITION_COLUMNS = ("_topic", "_partition", "_offset", "_timestamp")
REPLAY_FROM = datetime(2026, 2, 1, tzinfo=UTC)


def consume(lake: Lakehouse, broker: Broker, flow: FlowSpec) -> DataFrame:
    """Ingest all available messages for a topic flow into a managed bronze table, and return its contents."""
    ingestor = Ingestor.into(lake, managed=True, broker=broker)
    ingestor.run(flow)
    return ingestor.read(flow.sink.name)


def bronze_avro_topics_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest unframed Avro events from all topics matching a pattern into one table."""
    flow = load_packaged_flow("topics", "sensors_avro_raw")
    return consume(
        Lakehouse.scratch(spark), create_archive_broker(spark, data_dir), flow
    ).drop("_ingested_at")


def ingest_framed_avro_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a topic of framed Avro events, stripping the schema ID prefix."""
    flow = load_packaged_flow("topics", "events_framed_raw")
    bronze_df = consume(
        Lakehouse.scratch(spark), create_archive_broker(spark, data_dir), flow
    )
    return bronze_df.drop("_ingested_at", "_timestampType")


def ingest_topic_from_offsets(
    spark: SparkSession, data_dir: str, since: datetime = REPLAY_FROM
) -> DataFrame:
    """Replay the JSON topic from each partition's first message at or after ``since``, and expose its headers."""
    broker = create_archive_broker(spark, data_dir)
    flow = load_packaged_flow("topics", "sensors_json_raw")
    options = {
        "startingOffsets": broker.offsets_at(flow.source.topic, since),
        "includeHeaders": True,
    }
    bronze_df = consume(
        Lakehouse.scratch(spark),
        broker,
        replace(flow, source=replace(flow.source, options=options)),
    )
    return bronze_df.select(
        *POSITION_COLUMNS,
        "_value",
        zeroifnull(array_size("_headers")).alias("header_count"),
        get_header_text("_headers", CONTENT_TYPE_HEADER).alias("content_type"),
    )


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows, with the total row count in ``table_rows``."""
    return df.limit(num_rows).withColumn("table_rows", lit(df.count()).cast("bigint"))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON topic, then return ten rows of the new table with its total row count."""
    flow = load_packaged_flow("topics", "sensors_json_raw")
    bronze_df = consume(
        Lakehouse.scratch(spark), create_archive_broker(spark, data_dir), flow
    )
    return preview(bronze_df.select(*POSITION_COLUMNS, "_value"))


JSON_PAYLOADS_SQL = """
SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
FROM (SELECT *, try(decode(msg_value)) AS payload FROM topic_messages)
"""
JSON_TOPIC_SQL = f"""
SELECT msg_key AS _key, payload AS _value, topic AS _topic, msg_partition AS _partition, msg_offset AS _offset,
       msg_ts AS _timestamp, msg_ts_type AS _timestampType, headers AS _headers,
       doc->>'event_id' AS event_id, doc->>'event_ts' AS event_ts, doc->>'session_id' AS session_id,
       doc->>'customer_id' AS customer_id, doc->>'event_type' AS event_type, doc->>'product_id' AS product_id,
       doc->>'channel' AS channel
FROM ({JSON_PAYLOADS_SQL}) WHERE topic = 'sensors-json'
"""
REPLAYED_TOPIC_SQL = f"""
SELECT _topic, _partition, _offset, _timestamp, _value, coalesce(len(_headers), 0)::INTEGER AS header_count,
       decode([header.value FOR header IN _headers IF header.key = 'content-type'][-1]) AS content_type
FROM ({JSON_TOPIC_SQL})
QUALIFY _offset >= min(_offset) FILTER (_timestamp >= TIMESTAMPTZ '{REPLAY_FROM}') OVER (PARTITION BY _partition)
"""
