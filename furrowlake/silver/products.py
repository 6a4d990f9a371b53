"""Build an SCD Type 2 product history from repeated full catalogue exports, skipping unchanged rows."""

from pyspark.sql import DataFrame, SparkSession

from furrowlake.bronze.backfill import THREE_RUNS, RunFilters, backfill
from furrowlake.functions.casts import conform_to_schema
from furrowlake.operators.changes import ChangeLog
from furrowlake.sources.exports import PRODUCT_EXPORTS
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.change_tables import HistoryTable
from furrowlake.streaming.flows import Flow

LISTING_SCHEMA = (
    "product_id string, product_name string, category string, supplier string, price_eur decimal(12,2),"
    " exported_at timestamp"
)
PRODUCT_VALUES = ("product_name", "category", "supplier", "price_eur")

# A product missing from an export keeps its current version open, so this change log has no deletes.
PRODUCT_LOG = ChangeLog(
    keys=["product_id"],
    sequence_by="exported_at",
    values=PRODUCT_VALUES,
    skip_unchanged=True,
)


def get_valid_listings(raw_df: DataFrame) -> DataFrame:
    """Return typed listings with a non-null product ID and export timestamp."""
    return conform_to_schema(raw_df, LISTING_SCHEMA).dropna(
        subset=["product_id", "exported_at"]
    )


def read_exported_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid product listings directly from the export."""
    return get_valid_listings(PRODUCT_EXPORTS.read(spark, data_dir))


def product_history_flow(lake: Lakehouse) -> Flow:
    """Build the flow that maintains ``products_curated``.

    Unchanged rows are also logged, because a late-arriving change can turn them into new versions.
    """
    history_table = HistoryTable(
        lake, lake.silver.table("products_curated", TableKind.STREAMING), PRODUCT_LOG
    )
    return history_table.flow(
        get_valid_listings(lake.bronze.table("products_raw").stream())
    )


def products_curated(
    spark: SparkSession, data_dir: str, runs: RunFilters = THREE_RUNS
) -> DataFrame:
    """Incrementally merge catalogue exports into a history of product names, categories, suppliers and prices."""
    lake = backfill(spark, data_dir, [PRODUCT_EXPORTS], product_history_flow, runs=runs)
    return lake.silver.table("products_curated").read()


PRODUCT_HISTORY_SQL = """
WITH kept AS (
    SELECT *, {'name': product_name, 'category': category, 'supplier': supplier, 'price': price_eur} AS state
    FROM product_exports WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, exported_at
        ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, supplier DESC NULLS LAST,
                 price_eur DESC NULLS LAST) = 1
), changed AS (
    SELECT * FROM kept QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY exported_at)
)
SELECT product_id, product_name, category, supplier, price_eur, exported_at AS __START_AT,
       lead(exported_at) OVER (PARTITION BY product_id ORDER BY exported_at) AS __END_AT
FROM changed
"""
