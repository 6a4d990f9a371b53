"""A streaming table of sessions with no purchase within an hour of their last add-to-cart event."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, lit, struct

from furrowlake.bronze.backfill import THREE_RUNS, RunFilters, backfill
from furrowlake.functions.columns import collect_as_literal
from furrowlake.functions.times import HOUR, shift_instant
from furrowlake.operators.joins import lookup_join
from furrowlake.silver.events import CLEAN_EVENTS_SQL, read_event_stream
from furrowlake.sources.exports import APP_EVENTS
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow
from furrowlake.streaming.keyed_tables import KeyedTable

ABANDONMENT_TIMEOUT = HOUR


def abandoned_carts(events: DataFrame, as_of: Column) -> DataFrame:
    """Return sessions that timed out without a purchase before ``as_of``, with the count of distinct products added."""
    carts = (
        events.filter("event_type = 'add_to_cart' AND session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(
            F.max(struct("event_ts", "customer_id"))["customer_id"].alias(
                "customer_id"
            ),
            F.max("event_ts").alias("last_cart_ts"),
            count_distinct("product_id").alias("cart_products"),
        )
    )
    deadline = shift_instant("last_cart_ts", ABANDONMENT_TIMEOUT)
    purchases = events.filter("event_type = 'purchase'").select(
        "session_id", "event_ts"
    )
    converted_sessions = (
        lookup_join(
            purchases,
            carts.select("session_id", "last_cart_ts"),
            ["session_id"],
            "inner",
        )
        .filter(col("event_ts").between(col("last_cart_ts"), deadline))
        .select("session_id")
        .distinct()
    )
    return carts.filter(deadline < as_of).join(
        converted_sessions, "session_id", "left_anti"
    )


class AbandonedCarts(KeyedTable):
    """Abandoned carts keyed by session. The watermark is the latest event time seen, so replays are deterministic.

    A session can time out without receiving new events. Each batch therefore logs its latest event time, and also
    recomputes the sessions whose deadline the watermark has just passed.
    """

    def __init__(self, lake: Lakehouse):
        super().__init__(
            lake,
            lake.gold.table("abandoned_carts", TableKind.STREAMING),
            keys=["session_id"],
            summarise=self._cart_facts,
            derive=lambda facts: abandoned_carts(facts, self._now),
        )
        self._before = self._now = lit(None).cast("timestamp")

    def _cart_facts(self, events: DataFrame) -> DataFrame:
        is_cart_event = (
            col("event_type").isin("add_to_cart", "purchase")
            & col("session_id").isNotNull()
        )
        # Persist the previous watermark too, because on replay the log already includes this batch's events.
        return events.filter(is_cart_event | (col("event_ts") == self._now)).withColumn(
            "clock_before", self._before
        )

    def merge(self, batch_df: DataFrame, token: str) -> None:
        self._before = collect_as_literal(self.log.read(), F.max("event_ts"))
        self._now = greatest(
            self._before, collect_as_literal(batch_df, F.max("event_ts"))
        )
        super().merge(batch_df, token)

    def touched_keys(self, new_facts: DataFrame) -> DataFrame:
        prev_watermark = collect_as_literal(new_facts, F.min("clock_before"))
        recent_facts = self.log.read().filter(
            col("event_ts") >= shift_instant(prev_watermark, -ABANDONMENT_TIMEOUT)
        )
        return new_facts.unionByName(recent_facts)


def abandoned_carts_flow(lake: Lakehouse) -> Flow:
    """Build the flow that maintains ``abandoned_carts`` from new cleaned events."""
    return AbandonedCarts(lake).flow(
        read_event_stream(lake).drop("event_id", "channel")
    )


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, runs: RunFilters = THREE_RUNS
) -> DataFrame:
    """Detect abandoned carts incrementally from the event stream. A late-arriving purchase retracts its session."""
    lake = backfill(spark, data_dir, [APP_EVENTS], abandoned_carts_flow, runs=runs)
    return lake.gold.table("abandoned_carts").read()


ABANDONED_CARTS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}), carts AS (
    SELECT session_id, last(customer_id ORDER BY event_ts, customer_id) AS customer_id, max(event_ts) AS last_cart_ts,
           count(DISTINCT product_id) AS cart_products
    FROM clean WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL GROUP BY session_id
)
SELECT * FROM carts
WHERE last_cart_ts + INTERVAL 1 HOUR < (SELECT max(event_ts) FROM clean)
  AND NOT EXISTS (SELECT 1 FROM clean WHERE clean.session_id = carts.session_id AND event_type = 'purchase'
                                        AND event_ts BETWEEN last_cart_ts AND last_cart_ts + INTERVAL 1 HOUR)
"""
