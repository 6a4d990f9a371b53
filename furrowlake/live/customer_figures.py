"""Incrementally refresh ``customer_360`` from new events and the ``orders_curated`` change feed.

An update retracts an order's previous row and adds the new one, so a customer who loses an order is also refreshed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, try_divide, when, zeroifnull

from furrowlake.bronze.backfill import THREE_RUNS, RunFilters, backfill
from furrowlake.operators.changes import WEIGHT
from furrowlake.operators.sieve import KeySieve
from furrowlake.silver.events import curated_events_flow, curated_events_table
from furrowlake.silver.orders import read_order_edit_stream, order_history_flow
from furrowlake.sources.exports import APP_EVENTS, ORDER_CHANGES
from furrowlake.storage.folders import Folder
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow
from furrowlake.streaming.keyed_tables import KeyedTable


def compute_customer_deltas(order_changes: DataFrame, events: DataFrame) -> DataFrame:
    """Convert order changes and events into customer metric deltas. A retracted order yields a negative delta."""
    order_deltas = order_changes.select(
        "customer_id",
        col("op_ts").alias("last_order_ts"),
        col(WEIGHT).alias("total_orders"),
        (col(WEIGHT) * col("order_total_eur")).alias("total_spent_eur"),
    )
    event_deltas = events.select(
        "customer_id",
        lit(1).alias("total_events"),
        col("event_ts").alias("last_event_ts"),
    )
    return order_deltas.unionByName(event_deltas, allowMissingColumns=True)


def _sum_deltas(amounts: DataFrame) -> DataFrame:
    """Sum deltas by customer and order timestamp, so that an order and its retraction cancel out."""
    return amounts.groupBy("customer_id", "last_order_ts").agg(
        zeroifnull(F.sum("total_orders")).alias("total_orders"),
        zeroifnull(F.sum("total_spent_eur"))
        .cast("decimal(22,2)")
        .alias("total_spent_eur"),
        zeroifnull(F.sum("total_events")).alias("total_events"),
        F.max("last_event_ts").alias("last_event_ts"),
    )


def figures_of(amounts: DataFrame) -> DataFrame:
    """Aggregate ``compute_customer_deltas`` output into metrics, excluding customers with no orders or events."""
    total_orders = F.sum("total_orders")
    total_spent = F.sum("total_spent_eur").cast("decimal(22,2)")
    return (
        _sum_deltas(amounts)
        .groupBy("customer_id")
        .agg(
            total_orders.alias("total_orders"),
            total_spent.alias("total_spent_eur"),
            zeroifnull(try_divide(total_spent, total_orders))
            .cast("decimal(16,6)")
            .alias("avg_order_value_eur"),
            F.max(when(col("total_orders") > 0, col("last_order_ts"))).alias(
                "last_order_ts"
            ),
            F.sum("total_events").alias("total_events"),
            F.max("last_event_ts").alias("last_event_ts"),
        )
        .filter("total_orders > 0 OR total_events > 0")
    )


class LiveCustomers(KeyedTable):
    """The ``customer_360`` materialized view.

    Each batch's deltas are applied to the stored metrics. Only a maximum cannot be retracted incrementally, so metrics
    are recomputed from the log just for customers who have an order retracted without a later one being added.
    """

    def __init__(self, lake: Lakehouse):
        table = lake.gold.table("customer_360", TableKind.MATERIALIZED)
        super().__init__(
            lake, table, keys=["customer_id"], summarise=_sum_deltas, derive=figures_of
        )

    def resumed(
        self, new_facts: DataFrame, facts: DataFrame, stale_df: DataFrame
    ) -> DataFrame:
        latest_delta = max_by("total_orders", "last_order_ts").alias("latest_move")
        latest_deltas_df = (
            new_facts.filter("total_orders <> 0")
            .groupBy("customer_id")
            .agg(latest_delta)
        )
        recompute_keys = KeySieve(
            latest_deltas_df.filter("latest_move < 0"), ["customer_id"]
        )
        return recompute_keys.caught(facts).union(
            recompute_keys.missed(stale_df.select(new_facts.columns).union(new_facts))
        )


def live_customers_flow(lake: Lakehouse) -> Flow:
    """Build the ``customer_360`` flow. Run it after the ``orders_curated`` and ``events_curated`` flows."""
    customers = LiveCustomers(lake)
    events = curated_events_table(lake).stream(
        follower=Folder(lake.spark, customers.progress.folder)
    )
    return customers.flow(compute_customer_deltas(read_order_edit_stream(lake), events))


def customer_360_incremental(
    spark: SparkSession, data_dir: str, runs: RunFilters = THREE_RUNS
) -> DataFrame:
    """Build the customer view incrementally, recomputing only the customers affected by each run."""
    silver_flows = [curated_events_flow, order_history_flow]
    lake = backfill(
        spark,
        data_dir,
        [APP_EVENTS, ORDER_CHANGES],
        silver_flows,
        live_customers_flow,
        runs=runs,
    )
    return lake.gold.table("customer_360").read()
