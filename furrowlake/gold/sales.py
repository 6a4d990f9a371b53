"""``daily_sales_summary``: orders, customers and revenue per day, for finance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, zeroifnull

from furrowlake.functions.times import utc_date
from furrowlake.silver.orders import (
    CURRENT_ORDERS_SQL,
    ORDER_LOG,
    read_exported_changes,
)
from furrowlake.storage.lakehouse import Lakehouse


def compute_sales_by_day(orders_df: DataFrame) -> DataFrame:
    """Aggregate current orders of any status by the UTC date of their latest change, counting each order once."""
    return orders_df.groupBy(utc_date("op_ts").alias("sales_day")).agg(
        count("*").alias("total_orders"),
        count_distinct("customer_id").alias("customers"),
        zeroifnull(F.sum("item_count")).alias("total_items"),
        F.sum("order_total_eur").alias("revenue_eur"),
        avg("order_total_eur").alias("avg_order_value_eur"),
    )


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the orders, customers and revenue of each day as a gold table."""
    orders_df = ORDER_LOG.current(read_exported_changes(spark, data_dir))
    return Lakehouse.scratch(spark).refresh_view(
        "daily_sales_summary", compute_sales_by_day(orders_df)
    )


SALES_BY_DAY_SQL = f"""
SELECT op_ts::DATE AS sales_day, count(*) AS total_orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(item_count), 0)::BIGINT AS total_items, sum(order_total_eur)::DECIMAL(22, 2) AS revenue_eur,
       (((sum(order_total_eur) * 2000000)::HUGEINT + count(*)) // (2 * count(*)) * 0.000001)::DECIMAL(16, 6)
           AS avg_order_value_eur
FROM ({CURRENT_ORDERS_SQL}) GROUP BY sales_day
"""
