"""Cast app events to the silver schema and split them into curated and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession

from furrowlake.bronze.backfill import backfill
from furrowlake.functions.casts import conform_to_schema
from furrowlake.functions.times import instant_sql, utc_date
from furrowlake.operators.quality import filter_valid_rows, filter_invalid_rows
from furrowlake.sources.exports import APP_EVENTS
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import Table, TableKind
from furrowlake.streaming.flows import Flow, append_flow

# App event fields, in the order used by tables and messages.
EVENT_FIELDS = (
    "event_id",
    "event_ts",
    "session_id",
    "customer_id",
    "event_type",
    "product_id",
    "channel",
)
EVENT_SCHEMA = ", ".join(
    f"{name} {'timestamp' if name == 'event_ts' else 'string'}" for name in EVENT_FIELDS
)

# Data quality rule for events. An empty customer ID is not treated as missing.
EVENT_RULES = {
    "valid_events_record": "customer_id IS NOT NULL AND event_ts IS NOT NULL"
}


def typed_events(raw_df: DataFrame) -> DataFrame:
    """Cast raw events to ``EVENT_SCHEMA``. Unparseable timestamps become null."""
    return conform_to_schema(raw_df, EVENT_SCHEMA)


def clean_events(raw_df: DataFrame) -> DataFrame:
    """Return typed events with a non-null customer ID and timestamp. Duplicates are kept."""
    return filter_valid_rows(typed_events(raw_df), EVENT_RULES)


def read_exported_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read clean events directly from the export. The rows match ``events_curated``."""
    return clean_events(APP_EVENTS.read(spark, data_dir))


def read_event_stream(lake: Lakehouse) -> DataFrame:
    """Return a stream of clean events from the bronze table."""
    return clean_events(lake.bronze.table("events_raw").stream())


def curated_events_table(lake: Lakehouse) -> Table:
    """Return the curated table, clustered by date then customer for data skipping on either within large batches."""
    return lake.silver.table(
        "events_curated",
        TableKind.STREAMING,
        cluster_by=(utc_date("event_ts"), "customer_id", "event_ts"),
    )


def quarantined_events_table(lake: Lakehouse) -> Table:
    """Return the quarantine table, which has the same schema as the curated table."""
    return lake.silver.table("events_quarantine", TableKind.STREAMING)


def curated_events_flow(lake: Lakehouse) -> Flow:
    """Build the flow that appends new clean events to ``events_curated``."""
    return append_flow(read_event_stream(lake), curated_events_table(lake), lake.meta)


def quarantined_events_flow(lake: Lakehouse) -> Flow:
    """Build the flow that appends exactly the new events rejected by the curated flow to ``events_quarantine``."""
    invalid_df = filter_invalid_rows(
        typed_events(lake.bronze.table("events_raw").stream()), EVENT_RULES
    )
    return append_flow(invalid_df, quarantined_events_table(lake), lake.meta)


def events_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events through bronze into a typed, validated table, clustered by time and customer."""
    return curated_events_table(
        backfill(spark, data_dir, [APP_EVENTS], curated_events_flow)
    ).read()


def events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events that lack a customer ID or a parseable timestamp into a quarantine table."""
    return quarantined_events_table(
        backfill(spark, data_dir, [APP_EVENTS], quarantined_events_flow)
    ).read()


TYPED_EVENTS_SQL = f"""
SELECT event_id, {instant_sql("event_ts")} AS event_ts, session_id, customer_id, event_type, product_id, channel
FROM app_events
"""
CLEAN_EVENTS_SQL = f"SELECT * FROM ({TYPED_EVENTS_SQL}) WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL"
QUARANTINED_EVENTS_SQL = (
    f"SELECT * FROM ({TYPED_EVENTS_SQL}) WHERE customer_id IS NULL OR event_ts IS NULL"
)
