"""Live order counts and values per sales channel and status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from furrowlake.bronze.backfill import THREE_RUNS, RunFilters, backfill
from furrowlake.operators.changes import WEIGHT
from furrowlake.silver.orders import (
    CURRENT_ORDERS_SQL,
    read_order_edit_stream,
    order_history_flow,
)
from furrowlake.sources.exports import ORDER_CHANGES
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow
from furrowlake.streaming.keyed_tables import KeyedTable


def _sum_by_channel_and_status(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("sales_channel", "order_status").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("value_eur").cast("decimal(22,2)").alias("value_eur"),
    )


def status_totals_flow(lake: Lakehouse) -> Flow:
    """Build the ``status_totals`` flow from the ``orders_curated`` change feed, without reading unchanged orders.

    A retracted row has a negative weight, which subtracts the order from its previous group.
    """
    deltas = read_order_edit_stream(lake).select(
        "sales_channel",
        "order_status",
        col(WEIGHT).alias("order_count"),
        (col(WEIGHT) * col("order_total_eur")).alias("value_eur"),
    )
    totals_table = KeyedTable(
        lake,
        lake.gold.table("status_totals", TableKind.STREAMING),
        keys=["sales_channel", "order_status"],
        summarise=_sum_by_channel_and_status,
        derive=lambda amounts: _sum_by_channel_and_status(amounts).filter(
            "order_count > 0"
        ),
    )
    return totals_table.flow(deltas)


def stream_status_totals(
    spark: SparkSession, data_dir: str, runs: RunFilters = THREE_RUNS
) -> DataFrame:
    """Aggregate the order change stream incrementally into totals for current orders."""
    lake = backfill(
        spark,
        data_dir,
        [ORDER_CHANGES],
        order_history_flow,
        status_totals_flow,
        runs=runs,
    )
    return lake.gold.table("status_totals").read()


STATUS_TOTALS_SQL = f"""
SELECT sales_channel, order_status, count(*) AS order_count, sum(order_total_eur)::DECIMAL(22, 2) AS value_eur
FROM ({CURRENT_ORDERS_SQL}) GROUP BY ALL
"""
