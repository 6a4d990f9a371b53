"""The full lakehouse pipeline: six bronze tables, nine silver tables and four gold views."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, split, substr

from furrowlake.audits.row_counts import REFINED_KINDS, count_rows
from furrowlake.bronze.backfill import BRONZE_SINKS, build_export_flow
from furrowlake.gold.fields import CONDITIONS_BY_DAY_SQL
from furrowlake.gold.sales import SALES_BY_DAY_SQL
from furrowlake.gold.stock import STOCK_WITH_DETAILS_SQL
from furrowlake.live.daily_sales import live_sales_flow
from furrowlake.live.field_days import live_conditions_flow
from furrowlake.live.shelves import live_stock_flow
from furrowlake.plans.runs import GoldView, refresh_silver_and_gold
from furrowlake.plans.shop import CUSTOMER_VIEW, SHOP_TABLES_SQL, build_shop_flows
from furrowlake.silver import inventory, orders, products, sensors, weather
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import run_flows

FARM_FLOWS = (
    products.product_history_flow,
    sensors.curated_readings_flow,
    sensors.quarantined_readings_flow,
    inventory.curated_snapshots_flow,
    weather.curated_forecasts_flow,
)

GOLD_VIEWS = (
    CUSTOMER_VIEW,
    GoldView(
        "field_conditions", ["field_id", "field_day"], "readings", live_conditions_flow
    ),
    GoldView("daily_sales_summary", ["sales_day"], "revenue_eur", live_sales_flow),
    GoldView("current_stock", inventory.STOCK_KEYS, "stock_value_eur", live_stock_flow),
)


def run_farm_job(lake: Lakehouse, data_dir: str) -> None:
    """Stream new files from all six exports into bronze and then silver, and incrementally refresh gold."""
    run_flows(build_export_flow(lake, data_dir, dataset) for dataset in BRONZE_SINKS)
    refresh_silver_and_gold(
        lake,
        [*build_shop_flows(lake), *(flow(lake) for flow in FARM_FLOWS)],
        GOLD_VIEWS,
        orders.CHANGE_RULES,
    )


def count_table_rows(lake: Lakehouse) -> DataFrame:
    """Return ``layer``, ``table_name`` and ``row_count`` for every table except the flows' state tables."""
    counts_df = count_rows(
        lake.spark,
        lake.bronze.catalog,
        lake.schema_pattern,
        (TableKind.PLAIN, *REFINED_KINDS),
    )
    name_parts = split(substr("table_name", lit(len(lake.prefix) + 1)), r"\.")
    return counts_df.select(
        name_parts[0].alias("layer"), name_parts[1].alias("table_name"), "row_count"
    )


FARM_TABLES_SQL = {
    **{
        f"bronze.{sink.name}": f"SELECT * FROM {export.name}"
        for export, sink in BRONZE_SINKS.items()
    },
    **SHOP_TABLES_SQL,
    "silver.sensor_curated": sensors.VALID_READINGS_SQL,
    "silver.sensor_quarantine": sensors.QUARANTINED_READINGS_SQL,
    "silver.inventory_curated": inventory.TYPED_SNAPSHOTS_SQL,
    "silver.products_curated": products.PRODUCT_HISTORY_SQL,
    "silver.weather_curated": weather.TYPED_FORECASTS_SQL,
    "gold.field_conditions": CONDITIONS_BY_DAY_SQL,
    "gold.daily_sales_summary": SALES_BY_DAY_SQL,
    "gold.current_stock": STOCK_WITH_DETAILS_SQL,
}
TABLE_ROW_COUNTS_SQL = """
SELECT split_part(name, '.', 1) AS layer, split_part(name, '.', 2) AS table_name, row_count
FROM (VALUES {}) counts(name, row_count)
""".format(
    ", ".join(
        f"('{name}', (SELECT count(*) FROM ({sql})))"
        for name, sql in FARM_TABLES_SQL.items()
    )
)
