"""Refresh silver and gold from bronze in a scheduled run, and log the run's metrics."""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from furrowlake.audits.rule_metrics import rule_metrics_flow
from furrowlake.bronze.backfill import FlowFactory
from furrowlake.operators.changes import WEIGHT, consolidate_edits
from furrowlake.operators.quality import Rules
from furrowlake.silver.events import EVENT_RULES
from furrowlake.storage.edited_tables import MergeOnReadTable
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import Table, TableKind
from furrowlake.streaming.flows import Flow, run_flows
from furrowlake.streaming.keyed_tables import fact_log

_METRICS_SCHEMA = "inserted bigint, updated bigint, deleted bigint, recomputed bigint, row_count bigint, control_total decimal(38,2)"
_LOG_SCHEMA = f"run_no int, view_name string, {_METRICS_SCHEMA}, last_edits string, last_facts string"

# Floating-point sums vary slightly with summation order, which should not count as an update.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class GoldView:
    """A keyed gold table, the flow that maintains it, and the control total column consumers use for reconciliation."""

    name: str
    keys: Sequence[str]
    control: str
    flow: FlowFactory


def refresh_log(lake: Lakehouse) -> Table:
    """Return the log of inserted, updated, deleted and recomputed key counts and final row count per run and view."""
    return lake.gold.table("refresh_log", TableKind.STATE)


def _differs(field: StructField) -> Column:
    old = col("old")[field.name]
    new = col("new")[field.name]
    if field.dataType != DoubleType():
        return ~old.eqNullSafe(new)
    is_close = F.abs(old - new) <= _TOLERANCE * greatest(
        F.abs(old), F.abs(new), lit(1.0)
    )
    return ~old.eqNullSafe(new) & ~is_close.eqNullSafe(True)


def _compute_view_metrics(
    lake: Lakehouse,
    view: GoldView,
    last_edit_batch: str = "",
    last_fact_batch: str = "",
) -> DataFrame:
    """Build a view's refresh log row, covering changes since the batches recorded in its previous log row."""
    table = lake.gold.table(view.name)
    edits = MergeOnReadTable(table).edits
    facts = fact_log(table)
    weight = col(WEIGHT)
    new_edits_df = consolidate_edits(edits.appended_after(last_edit_batch))
    schema = new_edits_df.drop(WEIGHT).schema
    old, new = (
        F.max(when(condition, struct(*schema.names)))
        for condition in (weight < 0, weight > 0)
    )
    is_updated = (
        isnotnull("old")
        & isnotnull("new")
        & reduce(operator.or_, map(_differs, schema))
    )
    changes_df = (
        new_edits_df.groupBy(*view.keys)
        .agg(old.alias("old"), new.alias("new"))
        .select(
            isnull("old").cast("int").alias("inserted"),
            is_updated.cast("int").alias("updated"),
            isnull("new").cast("int").alias("deleted"),
        )
    )
    recomputed_df = (
        facts.appended_after(last_fact_batch)
        .select(*view.keys)
        .distinct()
        .select(lit(1).alias("recomputed"))
    )
    signed_control = when(weight > 0, col(view.control)).otherwise(-col(view.control))
    totals_df = edits.read().select(
        weight.alias("row_count"), signed_control.alias("control_total")
    )
    metrics_df = changes_df.unionByName(
        recomputed_df, allowMissingColumns=True
    ).unionByName(totals_df, allowMissingColumns=True)
    return metrics_df.select(
        lit(view.name).alias("view_name"),
        *(
            zeroifnull(F.sum(field.name)).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(_METRICS_SCHEMA)
        ),
        lit(max(edits.batches(), default="")).alias("last_edits"),
        lit(max(facts.batches(), default="")).alias("last_facts"),
    )


def refresh_silver_and_gold(
    lake: Lakehouse,
    silver_flows: Iterable[Flow],
    views: Sequence[GoldView],
    order_rules: Rules,
) -> None:
    """Run the silver and rule metrics flows until caught up, then refresh the gold views and log the run.

    A view with no new input gets no batch. Failed runs are not logged, so a retry reuses the run number and its log
    entry covers both attempts.
    """
    log_table = refresh_log(lake).declare(StructType.fromDDL(_LOG_SCHEMA))
    run_no = len(log_table.batches()) + 1
    metrics_flows = (
        rule_metrics_flow(lake, dataset, rules, "run_no", lit(run_no))
        for dataset, rules in (("events", EVENT_RULES), ("orders", order_rules))
    )
    run_flows([*silver_flows, *metrics_flows])
    run_flows(view.flow(lake) for view in views)

    last_run_rows = (
        row
        for batch in log_table.batches()[-1:]
        for row in log_table.read_batch(batch).collect()
    )
    last_batches = {
        row.view_name: (row.last_edits, row.last_facts) for row in last_run_rows
    }
    metrics_df = reduce(
        DataFrame.union,
        (
            _compute_view_metrics(lake, view, *last_batches.get(view.name, ()))
            for view in views
        ),
    )
    log_table.append_once(metrics_df.withColumn("run_no", lit(run_no)), f"run-{run_no}")
