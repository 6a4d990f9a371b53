"""Pass and fail counts for each data quality rule, per delivery or per run."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from furrowlake.bronze.backfill import backfill
from furrowlake.functions.casts import conform_to_schema
from furrowlake.functions.times import instant_sql
from furrowlake.operators.quality import Rules, rule_counts, evaluate_rules
from furrowlake.silver.events import EVENT_RULES, EVENT_SCHEMA
from furrowlake.silver.orders import CHANGE_RULES, CHANGE_SCHEMA, CHECKED_CHANGES_SQL
from furrowlake.sources.exports import APP_EVENTS, ORDER_CHANGES
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow, Progress

# Each dataset's bronze table and silver schema.
CHECKED_DATASETS = {
    "events": ("events_raw", EVENT_SCHEMA),
    "orders": ("orders_raw", CHANGE_SCHEMA),
}


def rule_metrics_flow(
    lake: Lakehouse, dataset: str, rules: Rules, by: str, value: Column
) -> Flow:
    """Build a flow that appends each micro-batch's rule counts per ``value`` exactly once.

    The target table, ``rule_metrics_by_<by>``, is shared across datasets.
    """
    source_table, schema = CHECKED_DATASETS[dataset]
    labelled_df = (
        lake.bronze.table(source_table)
        .stream()
        .withColumns({"dataset": lit(dataset), by: value})
    )
    typed_df = conform_to_schema(labelled_df, f"{schema}, dataset string, {by} int")
    # Column pruning does not cross the micro-batch boundary, so drop the columns no rule needs in the stream itself.
    rule_results, rule_flags = evaluate_rules(typed_df, rules, ["dataset", by])
    count_results = partial(rule_counts, rules=rule_flags, by=["dataset", by])
    metrics = lake.silver.table(f"rule_metrics_by_{by}", TableKind.STATE).declare(
        count_results(rule_results).schema
    )
    progress = Progress(lake.meta, lake.silver.name, f"{metrics.name}_{dataset}")
    return Flow(
        progress,
        lambda: rule_results,
        lambda batch, token: metrics.append_once(count_results(batch), token),
    )


def aggregate_rule_metrics(lake: Lakehouse, by: str) -> DataFrame:
    """Sum the stored pass and fail counts across micro-batches."""
    by_rule = (
        lake.silver.table(f"rule_metrics_by_{by}")
        .read()
        .groupBy("dataset", "rule_name", by)
    )
    return by_rule.agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))


def quality_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate quality rules on the event and order change streams, and return the counts per rule and delivery."""
    flow_factories = [
        partial(
            rule_metrics_flow,
            dataset=dataset,
            rules=rules,
            by="drop_no",
            value=col("drop_no"),
        )
        for dataset, rules in (("events", EVENT_RULES), ("orders", CHANGE_RULES))
    ]
    return aggregate_rule_metrics(
        backfill(spark, data_dir, [APP_EVENTS, ORDER_CHANGES], flow_factories),
        "drop_no",
    )


RULE_TOTALS_SQL = f"""
WITH changes AS ({CHECKED_CHANGES_SQL}), outcomes(dataset, rule_name, drop_no, holds) AS (
    SELECT 'events', 'valid_events_record', drop_no, customer_id IS NOT NULL AND {instant_sql("event_ts")} IS NOT NULL
    FROM app_events
    UNION ALL SELECT 'orders', 'valid_order_id', drop_no, order_id IS NOT NULL FROM changes
    UNION ALL SELECT 'orders', 'valid_order_total', drop_no, order_total_eur >= 0 FROM changes
    UNION ALL SELECT 'orders', 'valid_cdc_operation', drop_no,
                     op_type IN ('I', 'U', 'D') AND op_ts IS NOT NULL AND sequence_num IS NOT NULL FROM changes
)
SELECT dataset, rule_name, drop_no, count(*) FILTER (holds) AS passed, count(*) FILTER (holds IS NOT true) AS failed
FROM outcomes GROUP BY ALL
"""
