"""Inventory analytics: valuation, days of cover and stockout periods."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    try_divide,
    when,
    zeroifnull,
)

from furrowlake.analytics.purchases import with_product_version
from furrowlake.functions.times import utc_date
from furrowlake.operators.ordered import SkewAwareWindow, max_before
from furrowlake.silver.events import CLEAN_EVENTS_SQL, read_exported_events
from furrowlake.silver.inventory import (
    LATEST_COUNTS_SQL,
    STOCK_KEYS,
    STOCK_COUNTS_SQL,
    read_exported_snapshots,
    get_latest_stock_counts,
    get_stock_counts,
)
from furrowlake.silver.products import (
    PRODUCT_HISTORY_SQL,
    PRODUCT_LOG,
    read_exported_listings,
)

LAST_SALES_DAY = date(2026, 4, 19)
SALES_DAYS = 28


def compute_inventory_valuation(
    snapshots: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Compute inventory value per warehouse and snapshot, using prices as of the snapshot time."""
    total_value = F.sum(col("quantity") * col("price_eur"))
    return (
        with_product_version(
            get_stock_counts(snapshots), product_history, at="snapshot_ts"
        )
        .groupBy("warehouse_id", "snapshot_ts")
        .agg(
            count("*").alias("products"),
            F.sum("quantity").alias("units"),
            count_if(isnull("price_eur")).alias("unpriced_products"),
            zeroifnull(total_value).alias("value_eur"),
        )
    )


def days_of_cover(
    snapshots: DataFrame,
    events: DataFrame,
    last_day: date,
    lookback_days: int = SALES_DAYS,
) -> DataFrame:
    """Compute days of cover per product from its sales rate over the ``lookback_days`` ending on ``last_day``.

    Days of cover is null for products with no sales in that period.
    """
    is_recent = utc_date("event_ts").between(
        last_day - timedelta(days=lookback_days - 1), last_day
    )
    recent_purchases = events.filter(
        "event_type = 'purchase' AND product_id IS NOT NULL"
    ).filter(is_recent)
    return (
        get_latest_stock_counts(snapshots)
        .unionByName(
            recent_purchases.select("product_id", "event_ts"), allowMissingColumns=True
        )
        .groupBy("product_id")
        .agg(
            zeroifnull(F.sum("quantity")).alias("on_hand"),
            count("event_ts").alias("purchases"),
        )
        .withColumn(
            "days_of_cover",
            try_divide(col("on_hand") * float(lookback_days), "purchases"),
        )
    )


def find_stockout_periods(snapshots: DataFrame) -> DataFrame:
    """Find each maximal run of out-of-stock snapshots per warehouse and product, and the restock that ended it, if any.

    Gaps and islands: grouping by the previous in-stock timestamp yields exactly one run plus the snapshot after it.
    """
    stock_counts = get_stock_counts(snapshots)
    snapshot_ts = col("snapshot_ts")
    in_stock = col("quantity") > 0
    return (
        SkewAwareWindow(stock_counts, STOCK_KEYS, ["snapshot_ts"])
        .scan(stock_counts, last_stocked=max_before(when(in_stock, snapshot_ts)))
        .groupBy(*STOCK_KEYS, "last_stocked")
        .agg(
            F.min(snapshot_ts).alias("started_at"),
            F.max(when(~in_stock, snapshot_ts)).alias("last_empty_at"),
            count_if(~in_stock).alias("empty_counts"),
            F.max(when(in_stock, snapshot_ts)).alias("restocked_at"),
            F.max(when(in_stock, col("quantity"))).alias("restocked_quantity"),
        )
        .filter("empty_counts > 0")
        .drop("last_stocked")
    )


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each warehouse's exported stock counts using prices as of the snapshot time."""
    return compute_inventory_valuation(
        read_exported_snapshots(spark, data_dir),
        PRODUCT_LOG.history(read_exported_listings(spark, data_dir)),
    )


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, last_day: date = LAST_SALES_DAY
) -> DataFrame:
    """Estimate each product's days of cover from its sales rate over the last four weeks."""
    return days_of_cover(
        read_exported_snapshots(spark, data_dir),
        read_exported_events(spark, data_dir),
        last_day,
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period in which a product was out of stock in a warehouse."""
    return find_stockout_periods(read_exported_snapshots(spark, data_dir))


INVENTORY_VALUATION_SQL = f"""
SELECT warehouse_id, snapshot_ts, count(*) AS products, sum(quantity)::BIGINT AS units,
       count(*) - count(price_eur) AS unpriced_products,
       coalesce(sum(quantity::DECIMAL(20, 0) * price_eur), 0)::DECIMAL(38, 2) AS value_eur
FROM ({STOCK_COUNTS_SQL}) counts LEFT JOIN ({PRODUCT_HISTORY_SQL}) versions
    ON counts.product_id = versions.product_id
   AND __START_AT <= snapshot_ts AND snapshot_ts < coalesce(__END_AT, 'infinity')
GROUP BY ALL
"""
DAYS_OF_COVER_SQL = f"""
WITH stock AS (
    SELECT product_id, sum(quantity)::BIGINT AS units FROM ({LATEST_COUNTS_SQL}) GROUP BY ALL
), sales AS (
    SELECT product_id, count(*) AS sold FROM ({CLEAN_EVENTS_SQL})
    WHERE event_type = 'purchase' AND product_id IS NOT NULL AND event_ts::DATE BETWEEN '2026-03-23' AND '2026-04-19'
    GROUP BY ALL
)
SELECT product_id, coalesce(units, 0) AS on_hand, coalesce(sold, 0) AS purchases, 28 * on_hand / sold AS days_of_cover
FROM stock FULL JOIN sales USING (product_id)
"""
STOCKOUT_PERIODS_SQL = f"""
WITH counts AS ({STOCK_COUNTS_SQL})
SELECT empty.warehouse_id, empty.product_id, min(empty.snapshot_ts) AS started_at,
       max(empty.snapshot_ts) AS last_empty_at, count(*) AS empty_counts,
       stocked.snapshot_ts AS restocked_at, stocked.quantity AS restocked_quantity
FROM (FROM counts WHERE quantity <= 0) empty ASOF LEFT JOIN (FROM counts WHERE quantity > 0) stocked
    ON empty.warehouse_id = stocked.warehouse_id AND empty.product_id = stocked.product_id
   AND empty.snapshot_ts < stocked.snapshot_ts
GROUP BY ALL
"""
