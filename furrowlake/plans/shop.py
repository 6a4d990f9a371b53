"""The scheduled shop job: process landed events and order changes through bronze, silver and gold, then audit."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substr, when, zeroifnull

from furrowlake.audits.row_counts import count_rows
from furrowlake.audits.rule_metrics import aggregate_rule_metrics
from furrowlake.bronze.backfill import TWO_RUNS, attach_exports, replay
from furrowlake.gold.customers import CUSTOMER_VIEW_SQL
from furrowlake.ingest.ingestor import Ingestor
from furrowlake.ingest.spec import Spec, load_packaged_spec
from furrowlake.live.customer_figures import live_customers_flow
from furrowlake.operators.quality import Rules
from furrowlake.plans.runs import GoldView, refresh_silver_and_gold, refresh_log
from furrowlake.session import create_small_dataframe
from furrowlake.silver import events, orders
from furrowlake.sources.exports import APP_EVENTS, ORDER_CHANGES
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.streaming.flows import Flow

log = logging.getLogger(__name__)

CUSTOMER_VIEW = GoldView(
    "customer_360", ["customer_id"], "total_spent_eur", live_customers_flow
)

# The source sends some deletes without a total. The default rules quarantine them, leaving their orders open.
RULES_EXEMPTING_DELETES = {
    **orders.CHANGE_RULES,
    "valid_order_total": "order_total_eur >= 0 OR op_type = 'D'",
}


def build_shop_flows(
    lake: Lakehouse, order_rules: Rules = orders.CHANGE_RULES
) -> list[Flow]:
    """Build the flows for the shop's four silver tables."""
    return [
        orders.order_history_flow(lake, order_rules),
        events.curated_events_flow(lake),
        events.quarantined_events_flow(lake),
        orders.quarantined_changes_flow(lake, order_rules),
    ]


def refine_shop(lake: Lakehouse, order_rules: Rules = orders.CHANGE_RULES) -> None:
    """Load new bronze rows into the four silver tables, update the affected customers in gold, and log the run."""
    refresh_silver_and_gold(
        lake, build_shop_flows(lake, order_rules), [CUSTOMER_VIEW], order_rules
    )


def reprocess_orders(lake: Lakehouse, order_rules: Rules) -> None:
    """Reprocess silver and gold with updated order rules. All subsequent runs must use the same rules."""
    orders.rebuild_orders(lake, order_rules)
    refresh_silver_and_gold(lake, [], [CUSTOMER_VIEW], order_rules)


def run_shop_job(
    lake: Lakehouse,
    landing_dir: str,
    spec: Spec | None = None,
    order_rules: Rules = orders.CHANGE_RULES,
) -> dict[str, int]:
    """Run the ingest, refine and audit stages, stopping on failure. Return the audited row counts.

    ``spec`` must populate ``events_raw`` and ``orders_raw``; it defaults to the packaged ``shop`` spec. Every stage
    resumes from its checkpoint, so a run with no new files writes only its log entry.
    """
    Ingestor.into(lake, landing_dir).run(spec or load_packaged_spec("shop"))
    refine_shop(lake, order_rules)
    counts = dict(
        count_rows(lake.spark, lake.bronze.catalog, lake.schema_pattern).collect()
    )
    log.info("Row counts: %s", counts)
    return counts


def read_run_log(lake: Lakehouse) -> DataFrame:
    """Return one row per run with input row counts, failures per rule, and customer view refresh metrics."""

    def sum_for_rule(rule: str, row_count: Column) -> Column:
        return zeroifnull(F.sum(when(col("rule_name") == rule, row_count)))

    checked_count = col("passed") + col("failed")
    rule_names = [*events.EVENT_RULES, *orders.CHANGE_RULES]
    return (
        refresh_log(lake)
        .read()
        .filter(col("view_name") == CUSTOMER_VIEW.name)
        .join(aggregate_rule_metrics(lake, "run_no"), "run_no", "left")
        .groupBy("run_no")
        .agg(
            sum_for_rule("valid_events_record", checked_count).alias("new_events"),
            sum_for_rule("valid_order_id", checked_count).alias("new_changes"),
            *(
                sum_for_rule(rule, col("failed")).alias(
                    rule.replace("valid_", "failed_")
                )
                for rule in rule_names
            ),
            F.max("row_count").alias("gold_rows"),
            F.max(col("inserted") + col("updated") + col("deleted")).alias(
                "changed_customers"
            ),
            F.max("recomputed").alias("recomputed_customers"),
        )
    )


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shop's tables from the exports, then return row counts for the refined tables found in the catalog."""
    lake = Lakehouse.scratch(spark)
    attach_exports(lake, data_dir, [APP_EVENTS, ORDER_CHANGES])
    refine_shop(lake)
    counts_df = count_rows(spark, lake.bronze.catalog, lake.schema_pattern)
    return counts_df.withColumn(
        "table_name", substr("table_name", lit(len(lake.prefix) + 1))
    )


def rule_change_reprocess(
    spark: SparkSession, data_dir: str, new_rules: Rules = RULES_EXEMPTING_DELETES
) -> DataFrame:
    """Run the shop job, reprocess orders with ``new_rules``, and run again. Report table metrics after each step."""
    deliveries = replay(spark, data_dir, [APP_EVENTS, ORDER_CHANGES], TWO_RUNS)
    reports = []

    def run_and_report(
        step: Callable[[Lakehouse, Rules], None], lake: Lakehouse, rules: Rules
    ) -> None:
        step(lake, rules)
        tables = (
            lake.bronze.table("orders_raw"),
            *map(lake.silver.table, ("orders_quarantine", "orders_curated")),
        )
        sums = (
            zeroifnull(F.sum(name))
            for name in ("total_orders", "total_spent_eur", "total_events")
        )
        gold_metrics = (
            lake.gold.table(CUSTOMER_VIEW.name).read().agg(count("*"), *sums).first()
        )
        reports.append(
            (
                len(reports) + 1,
                *(table.read().count() for table in tables),
                *gold_metrics,
            )
        )

    run_and_report(refine_shop, lake := next(deliveries), orders.CHANGE_RULES)
    run_and_report(reprocess_orders, lake, new_rules)
    run_and_report(refine_shop, next(deliveries), new_rules)
    return create_small_dataframe(
        spark,
        reports,
        "run_no int, bronze_changes bigint, quarantined_changes bigint, versions bigint, gold_rows bigint,"
        " total_orders bigint, total_spent_eur decimal(32,2), total_events bigint",
    )


SHOP_TABLES_SQL = {
    "silver.events_curated": events.CLEAN_EVENTS_SQL,
    "silver.events_quarantine": events.QUARANTINED_EVENTS_SQL,
    "silver.orders_curated": orders.ORDER_HISTORY_SQL,
    "silver.orders_quarantine": orders.QUARANTINED_CHANGES_SQL,
    "gold.customer_360": CUSTOMER_VIEW_SQL,
}
SHOP_ROW_COUNTS_SQL = "SELECT * FROM (VALUES {}) counts(table_name, row_count)".format(
    ", ".join(
        f"('{name}', (SELECT count(*) FROM ({sql})))"
        for name, sql in SHOP_TABLES_SQL.items()
    )
)
