"""Point-in-time snapshots of the order table, reconstructed from its change log."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lead,
    lit,
    row_number,
    sequence,
    struct,
)

from furrowlake.functions.times import utc_date
from furrowlake.operators.changes import DELETED
from furrowlake.operators.joins import lookup_join
from furrowlake.session import checkpoint_dataframe
from furrowlake.silver.orders import (
    DEDUPLICATED_CHANGES_SQL,
    ORDER_LOG,
    ORDER_VALUES,
    read_exported_changes,
)

QUARTER_ENDS = (datetime(2026, 1, 1, tzinfo=UTC), datetime(2026, 4, 1, tzinfo=UTC))


def get_orders_as_of(changes: DataFrame, moments: Sequence[datetime]) -> DataFrame:
    """Return the orders that existed just before each timestamp in ``moments``.

    The latest change is chosen by sequence number, even when timestamps are out of order.
    """
    return (
        ORDER_LOG.winners(changes)
        .withColumn("as_of", explode(lit(list(moments))))
        .filter("op_ts < as_of")
        .groupBy("as_of", "order_id")
        .agg(F.max(struct("sequence_num", DELETED, *ORDER_VALUES)).alias("state"))
        .select("as_of", "order_id", "state.*")
        .filter(~col(DELETED))
        .select("as_of", "order_id", *ORDER_VALUES, "sequence_num")
    )


def _compute_daily_status_deltas(daily_states: DataFrame) -> DataFrame:
    """Compute the daily net change in order count and value per status as orders transition to newer states."""
    # Each order has at most one row per calendar day here, so window partitions stay small.
    prior_days_window = (
        Window.partitionBy("order_id")
        .orderBy("report_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_states.withColumn("former", F.max("state").over(prior_days_window))
        .filter("former IS NULL OR state.sequence_num > former.sequence_num")
        .selectExpr("report_day", "stack(2, 1, state, -1, former) AS (sign, moved)")
        .filter(~col("moved")[DELETED])
        .groupBy("report_day", "moved.order_status")
        .agg(
            F.sum("sign").alias("orders"),
            F.sum(col("sign") * col("moved.order_total_eur")).alias("value"),
        )
    )


def compute_backlog_by_day(changes: DataFrame) -> DataFrame:
    """Compute the order count and value per status at the end of each UTC day with at least one change.

    To avoid exploding every order across all days, deltas are accumulated per status, and only those running totals
    are forward-filled over the days on which a status has no changes.
    """
    latest_state = F.max(
        struct("sequence_num", DELETED, "order_status", "order_total_eur")
    ).alias("state")
    daily_states = checkpoint_dataframe(
        ORDER_LOG.winners(changes)
        .groupBy("order_id", utc_date("op_ts").alias("report_day"))
        .agg(latest_state)
    )
    # The calendar has only a few thousand rows per decade, so a single-partition window is safe.
    calendar_window = Window.partitionBy(isnull("report_day"))
    calendar = (
        daily_states.select("report_day")
        .distinct()
        .withColumn("day_no", row_number().over(calendar_window.orderBy("report_day")))
        .withColumn("last_day_no", count("*").over(calendar_window))
    )
    status_window = Window.partitionBy("order_status").orderBy("day_no")
    running_totals = lookup_join(
        _compute_daily_status_deltas(daily_states), calendar, ["report_day"]
    ).select(
        "order_status",
        "day_no",
        coalesce(lead("day_no").over(status_window) - 1, "last_day_no").alias(
            "until_day_no"
        ),
        F.sum("orders").over(status_window).alias("order_count"),
        F.sum("value").over(status_window).cast("decimal(22,2)").alias("value_eur"),
    )
    forward_filled = running_totals.filter("order_count > 0").withColumn(
        "day_no", explode(sequence("day_no", "until_day_no"))
    )
    return lookup_join(forward_filled, calendar, ["day_no"]).select(
        "report_day", "order_status", "order_count", "value_eur"
    )


def orders_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = QUARTER_ENDS
) -> DataFrame:
    """Reconstruct the order table at the end of each quarter."""
    return get_orders_as_of(read_exported_changes(spark, data_dir), moments)


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the daily backlog per status from the exported change log."""
    return compute_backlog_by_day(read_exported_changes(spark, data_dir))


ORDERS_AT_QUARTER_ENDS_SQL = f"""
SELECT as_of, order_id, {", ".join(ORDER_VALUES)}, sequence_num
FROM (SELECT *, unnest([TIMESTAMPTZ '2026-01-01', TIMESTAMPTZ '2026-04-01']) AS as_of FROM ({DEDUPLICATED_CHANGES_SQL}))
WHERE op_ts < as_of
QUALIFY row_number() OVER (PARTITION BY as_of, order_id ORDER BY sequence_num DESC) = 1 AND op_type <> 'D'
"""
BACKLOG_BY_DAY_SQL = f"""
WITH spans AS (
    SELECT *, op_ts::DATE AS since,
           min(op_ts::DATE) OVER (PARTITION BY order_id ORDER BY sequence_num
                                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS overtaken
    FROM ({DEDUPLICATED_CHANGES_SQL})
)
SELECT report_day, order_status, count(*) AS order_count, sum(order_total_eur)::DECIMAL(22, 2) AS value_eur
FROM (SELECT DISTINCT since AS report_day FROM spans)
JOIN spans ON since <= report_day AND report_day < coalesce(overtaken, 'infinity'::DATE)
WHERE op_type <> 'D' GROUP BY ALL
"""
