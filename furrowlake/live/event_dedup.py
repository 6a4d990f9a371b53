"""Streaming deduplication of redelivered events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, lit

from furrowlake.bronze.backfill import THREE_RUNS, RunFilters, backfill
from furrowlake.operators.layout import repartition_by_day, build_day_filter
from furrowlake.operators.sieve import KeySieve
from furrowlake.silver.events import CLEAN_EVENTS_SQL, read_event_stream
from furrowlake.sources.exports import APP_EVENTS
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow, Progress


def distinct_events_flow(lake: Lakehouse) -> Flow:
    """Build the flow that appends new events to ``events_distinct``, deduplicating on all seven columns.

    Duplicates can arrive arbitrarily late, so state can never expire and the target table itself serves as the state.
    Each batch reads only the days its events fall on, and shuffles only stored events with a matching ID and timestamp.
    """
    events = read_event_stream(lake)
    table = lake.silver.table("events_distinct", TableKind.STREAMING).declare(
        events.schema
    )

    def append_new_events(batch: DataFrame, token: str) -> None:
        flagged_events = batch.withColumn("is_new", lit(True))
        if table.batches():
            existing_events = table.read().filter(build_day_filter(batch, "event_ts"))
            candidate_duplicates = KeySieve(batch, ["event_id", "event_ts"]).caught(
                existing_events
            )
            flagged_events = flagged_events.unionByName(
                candidate_duplicates.withColumn("is_new", lit(False))
            )
        new_events = (
            flagged_events.groupBy(*batch.columns)
            .agg(bool_and("is_new").alias("is_new"))
            .filter("is_new")
        )
        table.append_once(repartition_by_day(new_events, "event_ts"), token)

    return Flow(Progress.of(table, lake.meta), lambda: events, append_new_events)


def stream_event_dedup(
    spark: SparkSession, data_dir: str, runs: RunFilters = THREE_RUNS
) -> DataFrame:
    """Deduplicate the event stream across runs, regardless of how late duplicates arrive."""
    lake = backfill(spark, data_dir, [APP_EVENTS], distinct_events_flow, runs=runs)
    return lake.silver.table("events_distinct").read()


DISTINCT_EVENTS_SQL = f"SELECT DISTINCT * FROM ({CLEAN_EVENTS_SQL})"
