"""``daily_sales_summary``, refreshed incrementally from the change feed of ``orders_curated``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from furrowlake.bronze.backfill import THREE_RUNS, RunFilters, backfill
from furrowlake.functions.times import utc_date
from furrowlake.operators.changes import WEIGHT
from furrowlake.silver.orders import read_order_edit_stream, order_history_flow
from furrowlake.sources.exports import ORDER_CHANGES
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow
from furrowlake.streaming.keyed_tables import KeyedTable


def compute_sales_deltas(order_edits: DataFrame) -> DataFrame:
    """Convert order edits to signed daily deltas. An updated order is retracted from the day of its previous change."""
    return order_edits.select(
        utc_date("op_ts").alias("sales_day"),
        "customer_id",
        col(WEIGHT).alias("orders"),
        (col(WEIGHT) * col("item_count").cast("bigint")).alias("items"),
        (col(WEIGHT) * col("order_total_eur")).alias("revenue"),
    )


def _sum_by_day_and_customer(adjustments: DataFrame) -> DataFrame:
    """Sum deltas by day and customer, the coarsest grain that supports distinct customer counts after retractions."""
    sums = (F.sum(name).alias(name) for name in ("orders", "items", "revenue"))
    return adjustments.groupBy("sales_day", "customer_id").agg(*sums)


def sales_of(adjustments: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_sales_deltas`` into a daily summary, omitting days with no remaining orders."""
    orders = F.sum("orders")
    revenue = F.sum("revenue").cast("decimal(22,2)")
    return (
        _sum_by_day_and_customer(adjustments)
        .filter("orders > 0")
        .groupBy("sales_day")
        .agg(
            orders.alias("total_orders"),
            count("customer_id").alias("customers"),
            zeroifnull(F.sum("items")).alias("total_items"),
            revenue.alias("revenue_eur"),
            (revenue / orders).cast("decimal(16,6)").alias("avg_order_value_eur"),
        )
    )


def live_sales_flow(lake: Lakehouse) -> Flow:
    """Build the ``daily_sales_summary`` flow, which reads only affected days. Run it after ``order_history_flow``."""
    sales_table = KeyedTable(
        lake,
        lake.gold.table("daily_sales_summary", TableKind.MATERIALIZED),
        keys=["sales_day"],
        time="sales_day",
        summarise=_sum_by_day_and_customer,
        derive=sales_of,
    )
    return sales_table.flow(compute_sales_deltas(read_order_edit_stream(lake)))


def daily_sales_incremental(
    spark: SparkSession, data_dir: str, runs: RunFilters = THREE_RUNS
) -> DataFrame:
    """Build the daily sales view incrementally, recomputing only the days with added or retracted orders."""
    lake = backfill(
        spark, data_dir, [ORDER_CHANGES], order_history_flow, live_sales_flow, runs=runs
    )
    return lake.gold.table("daily_sales_summary").read()
