"""``current_stock``, refreshed incrementally from new stock counts and the change feed of ``products_curated``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from furrowlake.gold.stock import enrich_latest_stock
from furrowlake.operators.changes import WEIGHT, consolidate_edits, get_current_versions
from furrowlake.silver.inventory import STOCK_KEYS, get_latest_stock_counts
from furrowlake.silver.products import PRODUCT_VALUES
from furrowlake.storage.edited_tables import MergeOnReadTable
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow
from furrowlake.streaming.keyed_tables import KeyedTable

_STOCK_COUNT_COLUMNS = (*STOCK_KEYS, "snapshot_ts", "quantity")


def _select_product_changes(facts: DataFrame) -> DataFrame:
    return facts.filter(isnotnull(WEIGHT)).select("product_id", *PRODUCT_VALUES, WEIGHT)


def _union_counts_and_product_changes(
    stock_counts: DataFrame, product_changes: DataFrame
) -> DataFrame:
    return stock_counts.select(*_STOCK_COUNT_COLUMNS).unionByName(
        _select_product_changes(product_changes), allowMissingColumns=True
    )


class LiveStock(KeyedTable):
    """The ``current_stock`` view, keyed by product so that product changes update stock rows without a new count."""

    def __init__(self, lake: Lakehouse):
        super().__init__(
            lake,
            lake.gold.table("current_stock", TableKind.MATERIALIZED),
            keys=["product_id"],
            summarise=lambda batch: _union_counts_and_product_changes(
                get_latest_stock_counts(batch.select(*_STOCK_COUNT_COLUMNS)), batch
            ),
            derive=lambda facts: enrich_latest_stock(
                facts.select(*_STOCK_COUNT_COLUMNS),
                consolidate_edits(_select_product_changes(facts)),
            ),
        )

    def resumed(
        self, new_facts: DataFrame, facts: DataFrame, stale: DataFrame
    ) -> DataFrame:
        """Return the input for recomputation, using each stock key's stored row in place of its count history."""
        return _union_counts_and_product_changes(
            stale.select(*_STOCK_COUNT_COLUMNS).union(
                new_facts.select(*_STOCK_COUNT_COLUMNS)
            ),
            facts,
        )


def live_stock_flow(lake: Lakehouse) -> Flow:
    """Build the ``current_stock`` flow. Run it after the ``inventory_curated`` and ``products_curated`` flows."""
    product_changes = get_current_versions(
        MergeOnReadTable(lake.silver.table("products_curated")).edits.stream()
    )
    return LiveStock(lake).flow(
        _union_counts_and_product_changes(
            lake.silver.table("inventory_curated").stream(), product_changes
        )
    )
