"""Order status transitions and the time spent in each status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, struct, unix_micros

from furrowlake.operators.joins import lookup_join
from furrowlake.operators.ordered import SkewAwareWindow, lead_value, lag_value
from furrowlake.operators.ranks import exact_median
from furrowlake.session import checkpoint_dataframe
from furrowlake.silver.orders import (
    ORDER_HISTORY_SQL,
    read_exported_changes,
    get_order_versions,
)

_TRANSITION_COLUMNS = ["from_status", "to_status"]


def extract_status_transitions(versions: DataFrame) -> DataFrame:
    """Return one row per order status transition, with the ``seconds`` spent in the previous status."""
    window = SkewAwareWindow(versions, ["order_id"], ["sequence_num"])
    status = struct("order_status")
    status_starts = window.scan(versions, before=lag_value(status)).filter(
        ~status.eqNullSafe(col("before"))
    )
    return (
        window.scan(status_starts, after=lead_value(struct("order_status", "op_ts")))
        .filter("after IS NOT NULL")
        .select(
            "order_id",
            col("order_status").alias("from_status"),
            col("after.order_status").alias("to_status"),
            ((unix_micros("after.op_ts") - unix_micros("op_ts")) / 1e6).alias(
                "seconds"
            ),
        )
    )


def compute_transition_stats(versions: DataFrame) -> DataFrame:
    """Compute counts and the mean and exact median time to transition per status pair. Null counts as a status."""
    transitions = checkpoint_dataframe(extract_status_transitions(versions))
    stats = transitions.groupBy(*_TRANSITION_COLUMNS).agg(
        count("*").alias("transitions"),
        count_distinct("order_id").alias("order_count"),
        avg("seconds").alias("avg_seconds"),
    )
    return lookup_join(
        stats,
        exact_median(transitions, _TRANSITION_COLUMNS, "seconds"),
        _TRANSITION_COLUMNS,
    ).withColumnRenamed("median", "median_seconds")


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order status transition counts and time in the previous status from the exported change log."""
    return compute_transition_stats(
        get_order_versions(read_exported_changes(spark, data_dir))
    )


TRANSITION_STATS_SQL = f"""
WITH stays AS (
    SELECT * FROM ({ORDER_HISTORY_SQL}) WINDOW log AS (PARTITION BY order_id ORDER BY __START_AT)
    QUALIFY row_number() OVER log = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER log
), moves AS (
    SELECT order_id, order_status AS from_status, lead(order_status) OVER log AS to_status,
           (epoch_us(lead(op_ts) OVER log) - epoch_us(op_ts)) / 1e6 AS seconds
    FROM stays WINDOW log AS (PARTITION BY order_id ORDER BY __START_AT)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       avg(seconds) AS avg_seconds, median(seconds) AS median_seconds
FROM moves WHERE seconds IS NOT NULL GROUP BY ALL
"""
