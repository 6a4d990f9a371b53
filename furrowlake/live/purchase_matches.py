"""Match app purchase events to the resulting orders, to identify purchases that never became an order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from furrowlake.bronze.backfill import THREE_RUNS, RunFilters, backfill
from furrowlake.functions.times import floor_instant, shift_instant
from furrowlake.operators.joins import lookup_join
from furrowlake.session import checkpoint_dataframe
from furrowlake.silver.events import CLEAN_EVENTS_SQL, read_event_stream
from furrowlake.silver.orders import VALID_CHANGES_SQL, read_change_stream
from furrowlake.sources.exports import APP_EVENTS, ORDER_CHANGES
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow
from furrowlake.streaming.keyed_tables import KeyedTable

MAX_ORDER_DELAY = timedelta(minutes=10)
TIME_BUCKET_COLUMN = "purchase_cell"

_CUSTOMER_BUCKET_KEYS = ("customer_id", TIME_BUCKET_COLUMN)


def union_purchases_and_orders(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Union purchase events and new app orders, filling missing columns with nulls.

    Rows are assigned to time buckets (``purchase_cell``) of width ``MAX_ORDER_DELAY``. Each order is replicated to both
    buckets that could contain its purchase, so a join key spans only a few minutes even for the busiest customer.
    """
    purchases = events.filter("event_type = 'purchase'").select(
        "customer_id",
        floor_instant("event_ts", MAX_ORDER_DELAY).alias(TIME_BUCKET_COLUMN),
        col("event_ts").alias("purchase_ts"),
    )
    order_bucket = floor_instant("op_ts", MAX_ORDER_DELAY)
    orders = changes.filter(
        "op_type = 'I' AND sales_channel = 'app' AND customer_id IS NOT NULL"
    ).select(
        "customer_id",
        explode(
            array(order_bucket, shift_instant(order_bucket, -MAX_ORDER_DELAY))
        ).alias(TIME_BUCKET_COLUMN),
        "order_id",
        col("op_ts").alias("order_ts"),
    )
    return purchases.unionByName(orders, allowMissingColumns=True)


def match_purchases(both: DataFrame, pairs_per_task: int = 1_000_000) -> DataFrame:
    """Left join distinct purchases to the orders that the same customer placed up to ``MAX_ORDER_DELAY`` later.

    Skewed keys with more than ``pairs_per_task`` candidate pairs are salted: purchases are split across several tasks,
    and orders are replicated to each of them.
    """
    deduplicated = checkpoint_dataframe(
        both.select(
            *_CUSTOMER_BUCKET_KEYS, "purchase_ts", "order_id", "order_ts"
        ).distinct()
    )
    num_tasks = ceil(count("purchase_ts") * count("order_ts") / pairs_per_task).alias(
        "tasks"
    )
    skewed_keys = (
        deduplicated.groupBy(*_CUSTOMER_BUCKET_KEYS).agg(num_tasks).filter("tasks > 1")
    )
    with_task_counts = lookup_join(
        deduplicated, skewed_keys, _CUSTOMER_BUCKET_KEYS
    ).fillna(1, ["tasks"])
    join_keys = [*_CUSTOMER_BUCKET_KEYS, "salt"]

    def salt_and_repartition(salt: Column, *columns: str) -> DataFrame:
        # Set the partition count explicitly, or AQE would coalesce by input size, which ignores the join's fan-out.
        salted = (
            with_task_counts.dropna(subset=columns)
            .withColumn("salt", salt)
            .select(*join_keys, *columns)
        )
        return salted.repartition(
            both.sparkSession.sparkContext.defaultParallelism, *join_keys
        )

    purchases = salt_and_repartition(
        pmod(xxhash64("purchase_ts"), "tasks"), "purchase_ts"
    ).alias("purchase")
    orders = salt_and_repartition(
        explode(sequence(lit(0), col("tasks") - 1)), "order_id", "order_ts"
    ).alias("order")
    key_conditions = [
        col(f"purchase.{key}") == col(f"order.{key}") for key in join_keys
    ]
    within_max_delay = col("order_ts").between(
        col("purchase_ts"), shift_instant("purchase_ts", MAX_ORDER_DELAY)
    )
    joined = purchases.join(orders, [*key_conditions, within_max_delay], "left")
    return joined.select("purchase.*", "order_id", "order_ts").drop("salt")


def purchase_matches_flow(lake: Lakehouse) -> Flow:
    """Build the ``purchase_matches`` flow. Batches recompute only affected time buckets, not full customer history."""
    matches_table = KeyedTable(
        lake,
        lake.gold.table("purchase_matches", TableKind.STREAMING),
        keys=_CUSTOMER_BUCKET_KEYS,
        time=TIME_BUCKET_COLUMN,
        derive=match_purchases,
    )
    return matches_table.flow(
        union_purchases_and_orders(read_event_stream(lake), read_change_stream(lake))
    )


def stream_purchase_order_match(
    spark: SparkSession, data_dir: str, runs: RunFilters = THREE_RUNS
) -> DataFrame:
    """Match app purchases to new orders incrementally. A late order retracts its purchase's unmatched row."""
    lake = backfill(
        spark, data_dir, [APP_EVENTS, ORDER_CHANGES], purchase_matches_flow, runs=runs
    )
    return lake.gold.table("purchase_matches").read().drop(TIME_BUCKET_COLUMN)


PURCHASE_MATCHES_SQL = f"""
SELECT DISTINCT purchases.customer_id, event_ts AS purchase_ts, order_id, op_ts AS order_ts
FROM (SELECT * FROM ({CLEAN_EVENTS_SQL}) WHERE event_type = 'purchase') purchases
LEFT JOIN (SELECT * FROM ({VALID_CHANGES_SQL}) WHERE op_type = 'I' AND sales_channel = 'app') new_orders
    ON purchases.customer_id = new_orders.customer_id AND op_ts BETWEEN event_ts AND event_ts + INTERVAL 10 MINUTE
"""
