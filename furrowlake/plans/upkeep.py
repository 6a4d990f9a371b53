"""Compact tables to restore read performance without changing their data. Run only while no flows are active."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from furrowlake.audits.row_counts import find_tables
from furrowlake.bronze.backfill import THREE_RUNS, backfill
from furrowlake.live.customer_figures import live_customers_flow
from furrowlake.operators.layout import cluster_by_time_and_key
from furrowlake.session import PARQUET_SETTINGS, configured, run_concurrently
from furrowlake.silver.events import curated_events_flow
from furrowlake.sources.exports import APP_EVENTS
from furrowlake.storage.edited_tables import MergeOnReadTable
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.streaming.flows import run_flows


def compact_events(
    lake: Lakehouse, min_files: int = 16, rows_per_file: int = 1_000_000
) -> None:
    """Rewrite ``events_curated`` into files clustered by event time and customer."""
    if lake.gold.table("customer_360").exists():
        # Refresh the view first, because it reads the files that compaction will replace.
        run_flows([live_customers_flow(lake)])
    table = lake.silver.table("events_curated")
    num_files = max(min_files, math.ceil(table.read().count() / rows_per_file))
    with configured(lake.spark, PARQUET_SETTINGS):
        table.overwrite(
            cluster_by_time_and_key(table.read(), "event_ts", "customer_id", num_files)
        )


def compact_edit_logs(lake: Lakehouse) -> None:
    """Compact each merge-on-read table's edit log into a new base snapshot."""
    tables = map(
        MergeOnReadTable,
        find_tables(lake.spark, lake.bronze.catalog, lake.schema_pattern),
    )
    with configured(lake.spark, PARQUET_SETTINGS):
        run_concurrently(
            lake.spark,
            MergeOnReadTable.fold,
            [table for table in tables if table.edits.exists()],
        )


def events_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill events over several runs, compact the table, and return each row with its data file name."""
    lake = backfill(spark, data_dir, [APP_EVENTS], curated_events_flow, runs=THREE_RUNS)
    compact_events(lake)
    return (
        lake.silver.table("events_curated")
        .read()
        .withColumn("data_file", col("_metadata.file_name"))
    )
