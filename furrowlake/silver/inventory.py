"""Cast warehouse stock snapshots, which are exported as strings, to the silver schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from furrowlake.bronze.backfill import backfill
from furrowlake.functions.casts import conform_to_schema
from furrowlake.functions.times import instant_sql
from furrowlake.sources.exports import INVENTORY_SNAPSHOTS
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow, append_flow

SNAPSHOT_SCHEMA = (
    "warehouse_id string, product_id string, snapshot_ts timestamp, quantity bigint"
)
STOCK_KEYS = ("warehouse_id", "product_id")


def cast_snapshots(raw_df: DataFrame) -> DataFrame:
    """Cast raw snapshots to ``SNAPSHOT_SCHEMA``. Unparseable timestamps and quantities become null."""
    return conform_to_schema(raw_df, SNAPSHOT_SCHEMA)


def read_exported_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed snapshots directly from the export. The rows match ``inventory_curated``."""
    return cast_snapshots(INVENTORY_SNAPSHOTS.read(spark, data_dir))


def get_stock_counts(snapshots_df: DataFrame) -> DataFrame:
    """Return the maximum quantity per warehouse, product and snapshot time, ignoring rows with nulls."""
    return (
        snapshots_df.dropna()
        .groupBy(*STOCK_KEYS, "snapshot_ts")
        .agg(F.max("quantity").alias("quantity"))
    )


def get_latest_stock_counts(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest ``get_stock_counts`` row for each warehouse and product, regardless of age."""
    latest = F.max(struct("snapshot_ts", "quantity"))
    return (
        snapshots_df.dropna()
        .groupBy(*STOCK_KEYS)
        .agg(latest.alias("latest"))
        .select(*STOCK_KEYS, "latest.*")
    )


def curated_snapshots_flow(lake: Lakehouse) -> Flow:
    """Build the flow that casts new snapshots and appends them to ``inventory_curated``."""
    snapshots_df = cast_snapshots(lake.bronze.table("inventory_raw").stream())
    return append_flow(
        snapshots_df,
        lake.silver.table("inventory_curated", TableKind.STREAMING),
        lake.meta,
    )


def inventory_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stock snapshots into a typed table. No rows are dropped."""
    lake = backfill(spark, data_dir, [INVENTORY_SNAPSHOTS], curated_snapshots_flow)
    return lake.silver.table("inventory_curated").read()


TYPED_SNAPSHOTS_SQL = f"""
SELECT warehouse_id, product_id, {instant_sql("snapshot_ts")} AS snapshot_ts,
       CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *') THEN try_cast(quantity AS BIGINT) END AS quantity
FROM inventory_snapshots
"""
STOCK_COUNTS_SQL = f"""
SELECT warehouse_id, product_id, snapshot_ts, max(quantity) AS quantity
FROM ({TYPED_SNAPSHOTS_SQL}) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
"""
LATEST_COUNTS_SQL = f"""
SELECT * FROM ({STOCK_COUNTS_SQL})
QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY snapshot_ts DESC) = 1
"""
