"""Referential integrity checks for orphaned foreign keys. Gold views retain these rows with empty attributes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from furrowlake.silver.events import CLEAN_EVENTS_SQL, read_exported_events
from furrowlake.silver.inventory import read_exported_snapshots
from furrowlake.silver.orders import (
    CURRENT_ORDERS_SQL,
    ORDER_LOG,
    read_exported_changes,
)
from furrowlake.silver.products import read_exported_listings
from furrowlake.silver.sensors import VALID_READINGS_SQL, read_exported_readings
from furrowlake.silver.weather import read_exported_forecasts


def count_orphans(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Return one row counting all rows, rows with a null ``key``, and rows and IDs with no match in ``reference_df``.

    Both sides are reduced to one row per ID before the join, so hot keys do not cause skew.
    """
    reference_ids = (
        reference_df.select(key).distinct().withColumn("is_known", lit(True))
    )
    is_orphan = isnotnull(key) & isnull("is_known")
    rows_per_key = col("count")
    return (
        df.groupBy(key)
        .count()
        .join(reference_ids, key, "left")
        .agg(
            zeroifnull(F.sum(rows_per_key)).alias("row_count"),
            zeroifnull(F.sum(when(isnull(key), rows_per_key))).alias("null_rows"),
            zeroifnull(F.sum(when(is_orphan, rows_per_key))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )


def orphan_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the product, customer and field IDs that have no match in the referenced dataset."""
    events = read_exported_events(spark, data_dir)
    products = read_exported_listings(spark, data_dir)
    app_orders = ORDER_LOG.current(read_exported_changes(spark, data_dir)).filter(
        "sales_channel = 'app'"
    )
    foreign_keys = {
        "events to products": (events, products, "product_id"),
        "inventory to products": (
            read_exported_snapshots(spark, data_dir),
            products,
            "product_id",
        ),
        "app orders to events": (app_orders, events, "customer_id"),
        "readings to forecasts": (
            read_exported_readings(spark, data_dir),
            read_exported_forecasts(spark, data_dir),
            "field_id",
        ),
    }
    count_dfs = (
        count_orphans(*fk).select(lit(name).alias("link"), "*")
        for name, fk in foreign_keys.items()
    )
    return reduce(DataFrame.union, count_dfs)


ORPHAN_COUNTS_SQL = f"""
WITH events AS ({CLEAN_EVENTS_SQL}), links(link, id, is_known) AS (
    SELECT 'events to products', product_id, product_id IN (SELECT product_id FROM product_exports) FROM events
    UNION ALL
    SELECT 'inventory to products', product_id, product_id IN (SELECT product_id FROM product_exports)
    FROM inventory_snapshots
    UNION ALL
    SELECT 'app orders to events', customer_id, customer_id IN (SELECT customer_id FROM events)
    FROM ({CURRENT_ORDERS_SQL}) WHERE sales_channel = 'app'
    UNION ALL
    SELECT 'readings to forecasts', field_id, field_id IN (SELECT field_id FROM weather_forecasts)
    FROM ({VALID_READINGS_SQL})
)
SELECT name AS link, count(link) AS row_count, count(link) - count(id) AS null_rows,
       count(id) FILTER (is_known IS NOT true) AS orphan_rows,
       count(DISTINCT id) FILTER (is_known IS NOT true) AS orphan_ids
FROM unnest(['events to products', 'inventory to products', 'app orders to events', 'readings to forecasts']) t(name)
LEFT JOIN links ON link = name GROUP BY name
"""
