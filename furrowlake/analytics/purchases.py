"""Purchase events enriched with product catalogue data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc

from furrowlake.functions.times import utc_period
from furrowlake.operators.changes import START_AT
from furrowlake.operators.joins import as_of_join, lookup_join
from furrowlake.operators.ranks import top_per_group
from furrowlake.session import checkpoint_dataframe
from furrowlake.silver.events import CLEAN_EVENTS_SQL, read_exported_events
from furrowlake.silver.products import (
    PRODUCT_HISTORY_SQL,
    PRODUCT_LOG,
    read_exported_listings,
)

_PRODUCT_DETAIL_COLUMNS = ("category", "supplier", "price_eur")


def with_product_version(
    df: DataFrame, product_history: DataFrame, at: str
) -> DataFrame:
    """Add the start time, category, supplier and price of the product version valid at each row's timestamp.

    Unmatched rows get nulls. Validity intervals are contiguous, so the most recently started version is the valid one.
    """
    return as_of_join(
        df,
        checkpoint_dataframe(
            product_history.select(
                "product_id",
                col(START_AT).alias("version_start"),
                *_PRODUCT_DETAIL_COLUMNS,
            )
        ),
        ["product_id"],
        at=at,
        known_from="version_start",
        values=["version_start", *_PRODUCT_DETAIL_COLUMNS],
    )


def rank_weekly_best_sellers(
    events: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by purchases per week and current category (null for unknown products)."""
    sales = (
        events.filter("event_type = 'purchase' AND product_id IS NOT NULL")
        .groupBy(utc_period("event_ts", "week").alias("week_start"), "product_id")
        .agg(
            count("*").alias("purchases"), count_distinct("customer_id").alias("buyers")
        )
    )
    categorized_sales = lookup_join(
        sales, products.select("product_id", "category"), ["product_id"]
    )
    top_products = top_per_group(
        categorized_sales,
        ["week_start", "category"],
        [desc("purchases"), col("product_id")],
        top_n,
    )
    return top_products.select(
        "week_start", "category", "place", "product_id", "purchases", "buyers"
    )


def purchases_priced_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each exported purchase with the catalogue price and supplier as of the purchase time."""
    purchases = read_exported_events(spark, data_dir).filter("event_type = 'purchase'")
    # Purchases are a small subset of the events; checkpoint them so the events are scanned only once.
    purchases = checkpoint_dataframe(
        purchases.select("event_id", "event_ts", "customer_id", "product_id")
    )
    return with_product_version(
        purchases,
        PRODUCT_LOG.history(read_exported_listings(spark, data_dir)),
        at="event_ts",
    )


def top_products_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most purchased products per category and week."""
    products = PRODUCT_LOG.current(read_exported_listings(spark, data_dir))
    return rank_weekly_best_sellers(read_exported_events(spark, data_dir), products)


PRICED_PURCHASES_SQL = f"""
SELECT event_id, event_ts, customer_id, events.product_id, __START_AT AS version_start, category, supplier, price_eur
FROM ({CLEAN_EVENTS_SQL}) events LEFT JOIN ({PRODUCT_HISTORY_SQL}) versions
    ON events.product_id = versions.product_id AND __START_AT <= event_ts AND event_ts < coalesce(__END_AT, 'infinity')
WHERE event_type = 'purchase'
"""
WEEKLY_BEST_SELLERS_SQL = f"""
SELECT week_start, category,
       row_number() OVER (PARTITION BY week_start, category ORDER BY purchases DESC, product_id)::INTEGER AS place,
       product_id, purchases, buyers
FROM (SELECT date_trunc('week', event_ts)::DATE AS week_start, category, product_id, count(*) AS purchases,
             count(DISTINCT customer_id) AS buyers
      FROM ({CLEAN_EVENTS_SQL}) LEFT JOIN (FROM ({PRODUCT_HISTORY_SQL}) WHERE __END_AT IS NULL) USING (product_id)
      WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5
"""
