"""``current_stock``: stock levels and value per warehouse, for logistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from furrowlake.operators.joins import lookup_join
from furrowlake.silver.inventory import (
    LATEST_COUNTS_SQL,
    read_exported_snapshots,
    get_latest_stock_counts,
)
from furrowlake.silver.products import (
    PRODUCT_HISTORY_SQL,
    PRODUCT_LOG,
    PRODUCT_VALUES,
    read_exported_listings,
)
from furrowlake.storage.lakehouse import Lakehouse


def enrich_latest_stock(snapshots_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Enrich the latest stock counts with current product attributes and stock value, null for unmatched products."""
    stock_df = lookup_join(
        get_latest_stock_counts(snapshots_df),
        products_df.select("product_id", *PRODUCT_VALUES),
        ["product_id"],
    )
    return stock_df.withColumn("stock_value_eur", col("quantity") * col("price_eur"))


def current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest stock per warehouse and product, with current details and value, as a gold table."""
    products_df = PRODUCT_LOG.current(read_exported_listings(spark, data_dir))
    stock_df = enrich_latest_stock(
        read_exported_snapshots(spark, data_dir), products_df
    )
    return Lakehouse.scratch(spark).refresh_view("current_stock", stock_df)


STOCK_WITH_DETAILS_SQL = f"""
SELECT counts.*, product_name, category, supplier, price_eur,
       (quantity::DECIMAL(20, 0) * price_eur)::DECIMAL(33, 2) AS stock_value_eur
FROM ({LATEST_COUNTS_SQL}) counts
LEFT JOIN (SELECT * FROM ({PRODUCT_HISTORY_SQL}) WHERE __END_AT IS NULL) products USING (product_id)
"""
