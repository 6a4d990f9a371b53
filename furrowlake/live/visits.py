"""Sessionisation of customer events into visits, which end after more than 30 minutes of inactivity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from furrowlake.bronze.backfill import THREE_RUNS, RunFilters, backfill
from furrowlake.functions.times import floor_instant, shift_instant
from furrowlake.operators.ordered import SkewAwareWindow, max_before
from furrowlake.operators.sieve import SINCE
from furrowlake.silver.events import CLEAN_EVENTS_SQL, read_event_stream
from furrowlake.sources.exports import APP_EVENTS
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow
from furrowlake.streaming.keyed_tables import KeyedTable

MAX_IDLE = timedelta(minutes=30)


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return spans.groupBy("customer_id", group_key.alias("cell")).agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("event_count").alias("event_count"),
        F.sum("purchases").alias("purchases"),
    )


def _merge_by_time_bucket(spans: DataFrame) -> DataFrame:
    """Merge spans that start in the same ``MAX_IDLE`` time bucket, since they must belong to the same visit."""
    return _merge_spans(spans, floor_instant("visit_start", MAX_IDLE))


def activity_spans(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into partial visits with the visit schema, at most 48 per customer per day."""
    event_spans = events.select(
        "customer_id",
        col("event_ts").alias("visit_start"),
        col("event_ts").alias("visit_end"),
        lit(1).alias("event_count"),
        col("event_type").eqNullSafe("purchase").cast("int").alias("purchases"),
    )
    return _merge_by_time_bucket(event_spans).drop("cell")


def visits_of(spans: DataFrame) -> DataFrame:
    """Merge spans into visits. Input spans may overlap and may include previously merged visits."""
    buckets = _merge_by_time_bucket(spans)
    window = SkewAwareWindow(buckets, ["customer_id"], ["cell"])
    is_new_visit = coalesce(
        col("visit_start") > shift_instant("seen", MAX_IDLE), lit(True)
    )
    flagged = window.scan(buckets, seen=max_before("visit_end")).withColumn(
        "opens", when(is_new_visit, col("cell"))
    )
    return _merge_spans(
        window.scan(flagged, opened=max_before("opens")), coalesce("opens", "opened")
    ).drop("cell")


class Visits(KeyedTable):
    """The ``customer_visits`` table. New spans merge with visits within ``MAX_IDLE``, so old spans are never read."""

    def __init__(self, lake: Lakehouse):
        super().__init__(
            lake,
            lake.gold.table("customer_visits", TableKind.STREAMING),
            keys=["customer_id"],
            position="visit_start",
            summarise=activity_spans,
            derive=visits_of,
        )

    def unsettled(self) -> Column:
        return col("visit_end") >= shift_instant(SINCE, -MAX_IDLE)

    def resumed(
        self, new_facts: DataFrame, facts: DataFrame, stale: DataFrame
    ) -> DataFrame:
        return stale.select(new_facts.columns).union(new_facts)


def visits_flow(lake: Lakehouse) -> Flow:
    """Build the flow that maintains ``customer_visits`` from new clean events."""
    return Visits(lake).flow(
        read_event_stream(lake).select("customer_id", "event_ts", "event_type")
    )


def stream_customer_visits(
    spark: SparkSession, data_dir: str, runs: RunFilters = THREE_RUNS
) -> DataFrame:
    """Sessionise the event stream incrementally. A late event can extend a stored visit or merge two visits."""
    lake = backfill(spark, data_dir, [APP_EVENTS], visits_flow, runs=runs)
    return lake.gold.table("customer_visits").read()


VISITS_SQL = f"""
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS opens
    FROM ({CLEAN_EVENTS_SQL})
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_ts) AS visit FROM marked
)
SELECT customer_id, min(event_ts) AS visit_start, max(event_ts) AS visit_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY customer_id, visit
"""
