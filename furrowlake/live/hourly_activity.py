"""Live hourly counts of events, purchases and customers per channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from furrowlake.bronze.backfill import THREE_RUNS, RunFilters, backfill
from furrowlake.functions.times import HOUR, floor_instant
from furrowlake.silver.events import CLEAN_EVENTS_SQL, read_event_stream
from furrowlake.sources.exports import APP_EVENTS
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow
from furrowlake.streaming.keyed_tables import KeyedTable

_GROUP_KEYS = ("hour_start", "channel")


def customer_hours(events: DataFrame) -> DataFrame:
    """Count events by hour, channel and customer, the coarsest grain that supports exact distinct customer counts."""
    return events.groupBy(
        floor_instant("event_ts", HOUR).alias("hour_start"), "channel", "customer_id"
    ).agg(
        count("*").alias("event_count"),
        count_if(col("event_type") == "purchase").alias("purchases"),
    )


def activity_by_hour(hours: DataFrame) -> DataFrame:
    """Roll up ``customer_hours`` output from any number of batches by hour and channel."""
    return hours.groupBy(*_GROUP_KEYS).agg(
        F.sum("event_count").alias("event_count"),
        F.sum("purchases").alias("purchases"),
        count_distinct("customer_id").alias("customers"),
    )


def hourly_activity_flow(lake: Lakehouse) -> Flow:
    """Build the ``hourly_activity`` flow. Each batch recomputes only the hours its events fall in."""
    activity_table = KeyedTable(
        lake,
        lake.gold.table("hourly_activity", TableKind.STREAMING),
        keys=_GROUP_KEYS,
        time="hour_start",
        summarise=customer_hours,
        derive=activity_by_hour,
    )
    return activity_table.flow(
        read_event_stream(lake).select(
            "event_ts", "channel", "customer_id", "event_type"
        )
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, runs: RunFilters = THREE_RUNS
) -> DataFrame:
    """Aggregate the event stream into hourly counts. Late events update their hour, with no lateness limit."""
    lake = backfill(spark, data_dir, [APP_EVENTS], hourly_activity_flow, runs=runs)
    return lake.gold.table("hourly_activity").read()


ACTIVITY_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, channel, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases, count(DISTINCT customer_id) AS customers
FROM ({CLEAN_EVENTS_SQL}) GROUP BY ALL
"""
