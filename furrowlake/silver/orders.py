"""Validate order CDC records and merge them into a history (SCD Type 2) or current-state (SCD Type 1) table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from furrowlake.bronze.backfill import THREE_RUNS, RunFilters, backfill
from furrowlake.functions.casts import conform_to_schema
from furrowlake.operators.changes import DELETED, ChangeLog, get_current_versions
from furrowlake.operators.quality import Rules, filter_valid_rows, filter_invalid_rows
from furrowlake.sources.exports import ORDER_CHANGES
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.change_tables import CurrentTable, HistoryTable
from furrowlake.streaming.flows import Flow, append_flow, run_flows

# Silver schema for order change records.
CHANGE_SCHEMA = (
    "order_id string, customer_id string, order_status string, sales_channel string, order_total_eur decimal(12,2),"
    " item_count int, op_type string, op_ts timestamp, sequence_num bigint, is_deleted boolean"
)

# Data quality rules for typed changes. They also apply to deletes.
CHANGE_RULES = {
    "valid_order_id": "order_id IS NOT NULL",
    "valid_order_total": "order_total_eur >= 0",
    "valid_cdc_operation": "op_type IN ('I', 'U', 'D') AND op_ts IS NOT NULL AND sequence_num IS NOT NULL",
}
ORDER_VALUES = (
    "customer_id",
    "order_status",
    "sales_channel",
    "order_total_eur",
    "item_count",
    "op_ts",
)

# The source's is_deleted flag can contradict op_type; op_type is authoritative.
ORDER_LOG = ChangeLog(
    keys=["order_id"],
    sequence_by="sequence_num",
    values=ORDER_VALUES,
    deletes="op_type = 'D'",
)


def cast_changes(raw_df: DataFrame) -> DataFrame:
    """Cast raw changes to ``CHANGE_SCHEMA``. Totals are rounded to cents, and numbers that overflow become null."""
    return conform_to_schema(raw_df, CHANGE_SCHEMA)


def get_valid_changes(raw_df: DataFrame, rules: Rules = CHANGE_RULES) -> DataFrame:
    """Return typed changes that pass all rules. Duplicates are kept."""
    return filter_valid_rows(cast_changes(raw_df), rules)


def read_exported_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid changes directly from the export."""
    return get_valid_changes(ORDER_CHANGES.read(spark, data_dir))


def get_order_versions(changes_df: DataFrame) -> DataFrame:
    """Return deduplicated inserts and updates: the history without ``__END_AT``, which requires an extra shuffle."""
    return ORDER_LOG.winners(changes_df).filter(~col(DELETED)).drop(DELETED)


def get_order_placements(changes_df: DataFrame) -> DataFrame:
    """Return the first version of each order, including deleted orders, with its timestamp as ``placed_at``."""
    first_version = F.min(
        struct(
            "sequence_num", "customer_id", "sales_channel", "order_total_eur", "op_ts"
        )
    )
    first_versions_df = (
        get_order_versions(changes_df)
        .groupBy("order_id")
        .agg(first_version.alias("first"))
        .select("order_id", "first.*")
    )
    return first_versions_df.drop("sequence_num").withColumnRenamed(
        "op_ts", "placed_at"
    )


def read_change_stream(lake: Lakehouse, rules: Rules = CHANGE_RULES) -> DataFrame:
    """Return a stream of valid changes from bronze and register it as the temporary view ``<prefix>orders_clean``."""
    view_name = f"{lake.prefix}orders_clean"
    get_valid_changes(
        lake.bronze.table("orders_raw").stream(), rules
    ).createOrReplaceTempView(view_name)
    return lake.spark.table(view_name)


def quarantined_changes_flow(lake: Lakehouse, rules: Rules = CHANGE_RULES) -> Flow:
    """Build the flow that appends new changes to ``orders_quarantine`` when any rule evaluates to false or null."""
    invalid_df = filter_invalid_rows(
        cast_changes(lake.bronze.table("orders_raw").stream()), rules
    )
    return append_flow(
        invalid_df,
        lake.silver.table("orders_quarantine", TableKind.STREAMING),
        lake.meta,
    )


def order_history_table(lake: Lakehouse) -> HistoryTable:
    return HistoryTable(
        lake, lake.silver.table("orders_curated", TableKind.STREAMING), ORDER_LOG
    )


def order_history_flow(lake: Lakehouse, rules: Rules = CHANGE_RULES) -> Flow:
    """Build the flow that maintains ``orders_curated``, with one row per order version."""
    return order_history_table(lake).flow(read_change_stream(lake, rules))


def current_orders_flow(lake: Lakehouse) -> Flow:
    """Build the flow that maintains ``orders_current``, for consumers that do not need history."""
    table = lake.silver.table("orders_current", TableKind.STREAMING)
    return CurrentTable(lake, table, ORDER_LOG).flow(read_change_stream(lake))


def read_order_edit_stream(lake: Lakehouse) -> DataFrame:
    """Return a stream of the current order versions added and retracted by ``order_history_flow``."""
    return get_current_versions(order_history_table(lake).edits.stream())


def rebuild_orders(lake: Lakehouse, rules: Rules) -> None:
    """Rebuild the history and quarantine tables entirely from bronze, applying ``rules`` retroactively.

    Both flows process their backlog first so that their saved progress stays consistent. Do not run this while orders
    are being ingested. Rerun it if it fails.
    """
    run_flows([order_history_flow(lake, rules), quarantined_changes_flow(lake, rules)])
    changes_df = cast_changes(lake.bronze.table("orders_raw").read())
    order_history_table(lake).rebuild(filter_valid_rows(changes_df, rules))
    lake.silver.table("orders_quarantine").overwrite(
        filter_invalid_rows(changes_df, rules)
    )


def orders_curated(
    spark: SparkSession, data_dir: str, runs: RunFilters = THREE_RUNS
) -> DataFrame:
    """Incrementally merge the change log into a history table with one row per order version."""
    lake = backfill(spark, data_dir, [ORDER_CHANGES], order_history_flow, runs=runs)
    return lake.silver.table("orders_curated").read()


def orders_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full history in one batch, to verify the incremental table or replace it after a rule change."""
    return ORDER_LOG.history(read_exported_changes(spark, data_dir))


def orders_upsert(
    spark: SparkSession, data_dir: str, runs: RunFilters = THREE_RUNS
) -> DataFrame:
    """Incrementally apply upserts and deletes from the change log to the current orders table."""
    lake = backfill(
        spark,
        data_dir,
        [ORDER_CHANGES],
        [current_orders_flow, quarantined_changes_flow],
        runs=runs,
    )
    return lake.silver.table("orders_current").read()


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream changes that fail any rule into a quarantine table."""
    return (
        backfill(spark, data_dir, [ORDER_CHANGES], quarantined_changes_flow)
        .silver.table("orders_quarantine")
        .read()
    )


CHECKED_CHANGES_SQL = """
SELECT *, coalesce(order_id IS NOT NULL AND order_total_eur >= 0 AND op_type IN ('I', 'U', 'D')
                   AND op_ts IS NOT NULL AND sequence_num IS NOT NULL, false) AS valid
FROM (SELECT order_id, customer_id, order_status, sales_channel,
             try_cast(round(order_total_eur, 2) AS DECIMAL(12, 2)) AS order_total_eur,
             try_cast(item_count AS INTEGER) AS item_count, op_type, op_ts, sequence_num, is_deleted, drop_no
      FROM order_changes)
"""
VALID_CHANGES_SQL = f"SELECT * EXCLUDE (valid) FROM ({CHECKED_CHANGES_SQL}) WHERE valid"
QUARANTINED_CHANGES_SQL = (
    f"SELECT * EXCLUDE (valid, drop_no) FROM ({CHECKED_CHANGES_SQL}) WHERE NOT valid"
)
DEDUPLICATED_CHANGES_SQL = f"""
SELECT *, lead(sequence_num) OVER (PARTITION BY order_id ORDER BY sequence_num) AS next_sequence_num
FROM (SELECT * FROM ({VALID_CHANGES_SQL})
      QUALIFY row_number() OVER (
          PARTITION BY order_id, sequence_num
          ORDER BY op_type = 'D' DESC, {", ".join(f"{name} DESC NULLS LAST" for name in ORDER_VALUES)}, drop_no) = 1)
"""
ORDER_HISTORY_SQL = f"""
SELECT order_id, {", ".join(ORDER_VALUES)}, sequence_num AS __START_AT, next_sequence_num AS __END_AT
FROM ({DEDUPLICATED_CHANGES_SQL}) WHERE op_type <> 'D'
"""
CURRENT_ORDERS_SQL = f"""
SELECT order_id, {", ".join(ORDER_VALUES)}, __START_AT AS sequence_num FROM ({ORDER_HISTORY_SQL}) WHERE __END_AT IS NULL
"""
PLACEMENTS_SQL = f"""
SELECT order_id, customer_id, sales_channel, order_total_eur, op_ts AS placed_at FROM ({ORDER_HISTORY_SQL})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY __START_AT) = 1
"""
