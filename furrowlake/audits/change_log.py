"""Reconciliation and anomaly checks for the order change log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from furrowlake.functions.casts import conform_to_schema
from furrowlake.operators.changes import END_AT, START_AT
from furrowlake.operators.ordered import SkewAwareWindow, lead_value, lag_value
from furrowlake.operators.quality import filter_valid_rows, passes_all
from furrowlake.silver.orders import (
    CHANGE_RULES,
    CHANGE_SCHEMA,
    CHECKED_CHANGES_SQL,
    DEDUPLICATED_CHANGES_SQL,
    ORDER_VALUES,
    VALID_CHANGES_SQL,
    read_exported_changes,
)
from furrowlake.sources.exports import ORDER_CHANGES


def _build_ledger_entry(outcome: Column, sign: int = 1) -> Column:
    amount = zeroifnull("order_total_eur") * sign
    return struct(
        "drop_no",
        outcome.alias("outcome"),
        lit(sign).alias("rows"),
        amount.alias("amount"),
    )


def reconcile(raw_changes: DataFrame) -> DataFrame:
    """Count raw changes and sum their amounts per delivery and outcome.

    The outcomes are ``quarantined``, ``duplicate``, ``delete``, ``closed_version`` and ``open_version``. Every valid
    change is first counted as a duplicate; offsetting entries then reclassify those retained by deduplication. This
    avoids having to rank duplicates. Ties are broken by earliest delivery.
    """
    typed_changes = conform_to_schema(raw_changes, f"{CHANGE_SCHEMA}, drop_no int")
    is_delete = (col("op_type") == "D").alias("is_delete")
    deduped = (
        filter_valid_rows(typed_changes, CHANGE_RULES)
        .groupBy("order_id", "sequence_num")
        .agg(
            F.max(
                struct(is_delete, *ORDER_VALUES, bitwise_not("drop_no"), "drop_no")
            ).alias("kept")
        )
        .select(
            "order_id",
            "sequence_num",
            "kept.is_delete",
            "kept.order_total_eur",
            "kept.drop_no",
        )
    )
    deduped = SkewAwareWindow(deduped, ["order_id"], ["sequence_num"]).scan(
        deduped, successor=lead_value("sequence_num")
    )
    outcome = (
        when(col("is_delete"), "delete")
        .when(isnull("successor"), "open_version")
        .otherwise("closed_version")
    )
    initial_outcome = when(passes_all(CHANGE_RULES), "duplicate").otherwise(
        "quarantined"
    )
    return (
        typed_changes.select(inline(array(_build_ledger_entry(initial_outcome))))
        .union(
            deduped.select(
                inline(
                    array(
                        _build_ledger_entry(lit("duplicate"), -1),
                        _build_ledger_entry(outcome),
                    )
                )
            )
        )
        .groupBy("drop_no", "outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("amount").cast("decimal(22,2)").alias("amount_eur"),
        )
        .filter("row_count > 0")
    )


def find_log_anomalies(changes: DataFrame) -> DataFrame:
    """Return one row per order, sequence number and detected anomaly (``finding``).

    ``conflict``: different changes share the sequence number. ``missing_insert``: an update or delete targets an order
    that does not exist. ``double_insert``: an insert targets an existing order. ``time_reversed``: the timestamp is
    earlier than that of the previous sequence number.
    """
    change = struct("op_type", *ORDER_VALUES)
    op_type = col("op_type")
    positions = changes.groupBy("order_id", "sequence_num").agg(
        F.min(op_type).alias(
            "op_type"
        ),  # Precedence is D, then I, then U, which matches alphabetical order.
        F.max("op_ts").alias("op_ts"),
        (F.min(change) != F.max(change)).alias("conflict"),
    )
    window = SkewAwareWindow(positions, ["order_id"], ["sequence_num"])
    with_previous = window.scan(
        positions, existed=lag_value(op_type != "D"), time_before=lag_value("op_ts")
    )
    order_existed = col("existed").eqNullSafe(True)
    anomaly_conditions = {
        "conflict": col("conflict"),
        "missing_insert": (op_type != "I") & ~order_existed,
        "double_insert": (op_type == "I") & order_existed,
        "time_reversed": col("op_ts") < col("time_before"),
    }
    finding = explode(
        array(
            *(when(condition, name) for name, condition in anomaly_conditions.items())
        )
    )
    return with_previous.select(
        "order_id", "sequence_num", finding.alias("finding")
    ).dropna(subset=["finding"])


def compute_order_coverage(raw_changes: DataFrame, history: DataFrame) -> DataFrame:
    """Return the bronze row count, silver version count and open version's start per order ID, including null."""
    return (
        conform_to_schema(raw_changes, "order_id string")
        .unionByName(
            history.select("order_id", START_AT, END_AT), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            count_if(isnull(START_AT)).alias("bronze_rows"),
            count(START_AT).alias("versions"),
            F.max(when(isnull(END_AT), col(START_AT))).alias("open_start"),
        )
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every order change as quarantined, duplicate, delete, closed version or open version."""
    return reconcile(ORDER_CHANGES.read(spark, data_dir))


def change_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting changes, missing or double inserts and out-of-order timestamps in the order change log."""
    return find_log_anomalies(read_exported_changes(spark, data_dir))


RECONCILIATION_SQL = f"""
WITH kept AS ({DEDUPLICATED_CHANGES_SQL}), outcomes AS (
    SELECT drop_no, order_total_eur, 'quarantined' AS outcome FROM ({CHECKED_CHANGES_SQL}) WHERE NOT valid
    UNION ALL
    SELECT *, 'duplicate' FROM (SELECT drop_no, order_total_eur FROM ({VALID_CHANGES_SQL})
                                EXCEPT ALL SELECT drop_no, order_total_eur FROM kept)
    UNION ALL
    SELECT drop_no, order_total_eur, CASE WHEN op_type = 'D' THEN 'delete'
                                          WHEN next_sequence_num IS NULL THEN 'open_version' ELSE 'closed_version' END
    FROM kept
)
SELECT drop_no, outcome, count(*) AS row_count, coalesce(sum(order_total_eur), 0)::DECIMAL(22, 2) AS amount_eur
FROM outcomes GROUP BY ALL
"""
LOG_ANOMALIES_SQL = f"""
WITH positions AS (
    SELECT order_id, sequence_num, max(op_ts) AS moment,
           CASE WHEN bool_or(op_type = 'D') THEN 'D' WHEN bool_or(op_type = 'I') THEN 'I' ELSE 'U' END AS operation,
           count(DISTINCT (op_type, {", ".join(ORDER_VALUES)})) AS variants
    FROM ({VALID_CHANGES_SQL}) GROUP BY order_id, sequence_num
), linked AS (
    SELECT *, lag(operation, 1, 'D') OVER log AS operation_before, lag(moment) OVER log AS moment_before
    FROM positions WINDOW log AS (PARTITION BY order_id ORDER BY sequence_num)
)
SELECT order_id, sequence_num, 'conflict' AS finding FROM linked WHERE variants > 1
UNION ALL SELECT order_id, sequence_num, 'missing_insert' FROM linked WHERE operation <> 'I' AND operation_before = 'D'
UNION ALL SELECT order_id, sequence_num, 'double_insert' FROM linked WHERE operation = 'I' AND operation_before <> 'D'
UNION ALL SELECT order_id, sequence_num, 'time_reversed' FROM linked WHERE moment < moment_before
"""
