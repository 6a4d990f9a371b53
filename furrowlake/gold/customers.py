"""``customer_360``: current order and app activity metrics per customer, and the row changes between refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, zeroifnull

from furrowlake.operators.changes import diff_snapshots
from furrowlake.silver.events import CLEAN_EVENTS_SQL, clean_events
from furrowlake.silver.orders import CURRENT_ORDERS_SQL, ORDER_LOG, get_valid_changes
from furrowlake.sources.exports import APP_EVENTS, ORDER_CHANGES
from furrowlake.storage.lakehouse import Lakehouse


def compute_order_metrics(orders_df: DataFrame) -> DataFrame:
    """Aggregate current orders of any status by customer. Orders with a null customer ID form one group."""
    return orders_df.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        F.sum("order_total_eur").alias("total_spent_eur"),
        avg("order_total_eur").alias("avg_order_value_eur"),
        F.max("op_ts").alias("last_order_ts"),
    )


def compute_event_metrics(events_df: DataFrame) -> DataFrame:
    """Aggregate clean events by customer, including duplicates."""
    return events_df.groupBy("customer_id").agg(
        count("*").alias("total_events"), F.max("event_ts").alias("last_event_ts")
    )


def build_customer_view(orders_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return one row per customer with a current order or a clean event.

    If either side of the join is missing, its metrics are zero and its timestamp is null.
    """
    # Both sides are already aggregated on the join key, so the join needs no shuffle and has no key skew.
    joined_df = compute_order_metrics(orders_df).join(
        compute_event_metrics(events_df), "customer_id", "full"
    )
    metric_cols = (
        "total_orders",
        "total_spent_eur",
        "avg_order_value_eur",
        "total_events",
    )
    return joined_df.withColumns({name: zeroifnull(name) for name in metric_cols})


def exported_customer_view(
    spark: SparkSession, data_dir: str, predicate: str = "true"
) -> DataFrame:
    """Run ``build_customer_view`` directly on the exported deliveries that match the SQL ``predicate``."""
    changes_df, events_df = (
        export.read(spark, data_dir).filter(predicate)
        for export in (ORDER_CHANGES, APP_EVENTS)
    )
    return build_customer_view(
        ORDER_LOG.current(get_valid_changes(changes_df)), clean_events(events_df)
    )


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each customer's current orders, spend and app activity as a gold table, and return it from there."""
    return Lakehouse.scratch(spark).refresh_view(
        "customer_360", exported_customer_view(spark, data_dir)
    )


def customer_360_changes(
    spark: SparkSession, data_dir: str, last_refreshed_drop: int = 10
) -> DataFrame:
    """Store, for downstream consumers, the customer rows that the latest deliveries insert, update or delete."""
    previous_df = exported_customer_view(
        spark, data_dir, f"drop_no <= {last_refreshed_drop:d}"
    )
    changes_df = diff_snapshots(
        previous_df, exported_customer_view(spark, data_dir), ["customer_id"]
    )
    return Lakehouse.scratch(spark).refresh_view("customer_360_changes", changes_df)


CUSTOMER_VIEW_SQL = f"""
SELECT customer_id, count(total) AS total_orders, coalesce(sum(total), 0)::DECIMAL(22, 2) AS total_spent_eur,
       coalesce(((sum(total) * 2000000)::HUGEINT + count(total)) // nullif(2 * count(total), 0) * 0.000001,
                0)::DECIMAL(16, 6) AS avg_order_value_eur,
       max(op_ts) AS last_order_ts, count(event_ts) AS total_events, max(event_ts) AS last_event_ts
FROM (SELECT customer_id, order_total_eur AS total, op_ts FROM ({CURRENT_ORDERS_SQL})
      UNION ALL BY NAME
      SELECT customer_id, event_ts FROM ({CLEAN_EVENTS_SQL}))
GROUP BY customer_id
"""
CUSTOMER_CHANGES_SQL = f"""
WITH earlier_events AS (SELECT * FROM app_events WHERE drop_no <= 10),
     earlier_changes AS (SELECT * FROM order_changes WHERE drop_no <= 10),
     old AS (WITH app_events AS (FROM earlier_events), order_changes AS (FROM earlier_changes) {CUSTOMER_VIEW_SQL}),
     new AS ({CUSTOMER_VIEW_SQL})
SELECT new.*, CASE WHEN old.total_orders IS NULL THEN 'insert' ELSE 'update' END AS change_type
FROM (FROM new EXCEPT FROM old) new LEFT JOIN old ON new.customer_id IS NOT DISTINCT FROM old.customer_id
UNION ALL
SELECT old.*, 'delete' FROM old ANTI JOIN new ON new.customer_id IS NOT DISTINCT FROM old.customer_id
"""
