"""Merge events from files, the JSON topic and Avro topics, deduplicating by event ID."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    lit,
    nullif,
    struct,
)

from furrowlake.bronze.backfill import attach_exports
from furrowlake.functions.columns import nulls_last
from furrowlake.ingest.ingestor import Ingestor
from furrowlake.ingest.spec import load_packaged_flow
from furrowlake.silver.events import EVENT_FIELDS, clean_events
from furrowlake.sources.brokers import create_archive_broker
from furrowlake.sources.exports import APP_EVENTS
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow, run_flows
from furrowlake.streaming.keyed_tables import KeyedTable

# Bronze table for each origin, ordered from highest to lowest priority.
BRONZE_TABLES_BY_ORIGIN = {
    "file": "events_raw",
    "json": "sensors_json_raw",
    "avro": "sensors_avro_raw",
}


def clean_source_events(raw_df: DataFrame, origin: str) -> DataFrame:
    """Return an origin's clean events that have an ID. Empty strings, used for missing values in Avro, become null."""
    normalized_df = raw_df.select(
        *(nullif(name, lit("")).alias(name) for name in EVENT_FIELDS)
    )
    return (
        clean_events(normalized_df)
        .dropna(subset=["event_id"])
        .withColumn("origin", lit(origin))
    )


def merged_events(seen: DataFrame) -> DataFrame:
    """Deduplicate events by ID, counting the copies and distinct origins of each.

    Keeps the record from the highest-priority origin. Ties are broken by earliest timestamp, then by the smallest
    values in the remaining fields.
    """
    origin_rank = array_position(
        lit(list(BRONZE_TABLES_BY_ORIGIN)), col("origin")
    ).alias("trust")
    preferred_record = F.min(
        struct(origin_rank, "event_ts", *nulls_last(*EVENT_FIELDS[2:]), "origin")
    )
    origin_count = sum(
        bool_or(col("origin") == origin).cast("int")
        for origin in BRONZE_TABLES_BY_ORIGIN
    )
    return (
        seen.groupBy("event_id")
        .agg(
            preferred_record.alias("winner"),
            count("*").alias("copies"),
            origin_count.alias("origins"),
        )
        .select("*", "winner.*")
        .select(*EVENT_FIELDS, "origin", "copies", "origins")
    )


def merged_events_flow(lake: Lakehouse) -> Flow:
    """Build the flow that upserts all origins' bronze events into ``events_merged``, keeping the top-ranked record."""
    table = lake.silver.table("events_merged", TableKind.STREAMING)
    merged_table = KeyedTable(lake, table, keys=["event_id"], derive=merged_events)
    streams = (
        clean_source_events(lake.bronze.table(name).stream(), origin)
        for origin, name in BRONZE_TABLES_BY_ORIGIN.items()
    )
    return merged_table.flow(reduce(DataFrame.unionByName, streams))


def events_multi_source_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge events from files, the JSON topic and Avro topics into a table with one row per event ID."""
    lake = Lakehouse.scratch(spark)
    attach_exports(lake, data_dir, [APP_EVENTS])
    topic_flows = [
        load_packaged_flow("topics", BRONZE_TABLES_BY_ORIGIN[origin])
        for origin in ("json", "avro")
    ]
    Ingestor.into(lake, broker=create_archive_broker(spark, data_dir)).run(topic_flows)
    run_flows([merged_events_flow(lake)])
    return lake.silver.table("events_merged").read()
