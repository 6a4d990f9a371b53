"""Last-touch attribution of orders to app activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from furrowlake.functions.times import shift_instant
from furrowlake.operators.joins import as_of_join
from furrowlake.session import checkpoint_dataframe
from furrowlake.silver.events import CLEAN_EVENTS_SQL, read_exported_events
from furrowlake.silver.orders import (
    PLACEMENTS_SQL,
    read_exported_changes,
    get_order_placements,
)

LOOKBACK = timedelta(days=7)

_TOUCH_COLUMN_MAPPING = {
    "event_ts": "touch_ts",
    "session_id": "touch_session_id",
    "channel": "touch_channel",
}


def attribute_last_touch(
    orders: DataFrame, events: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Join each order to its customer's latest event in ``[placed_at - lookback, placed_at]``, or nulls if none."""
    return as_of_join(
        orders,
        events.withColumnsRenamed(_TOUCH_COLUMN_MAPPING),
        ["customer_id"],
        at="placed_at",
        known_from="touch_ts",
        values=list(_TOUCH_COLUMN_MAPPING.values()),
        still_holds=col("placed_at") <= shift_instant("touch_ts", lookback),
    )


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute all exported orders, including deleted ones, to the last app event in the week before placement."""
    orders = get_order_placements(read_exported_changes(spark, data_dir))
    placements = checkpoint_dataframe(
        orders.select("order_id", "customer_id", "placed_at", "order_total_eur")
    )
    return attribute_last_touch(placements, read_exported_events(spark, data_dir))


LAST_TOUCH_ATTRIBUTION_SQL = f"""
SELECT order_id, orders.customer_id, placed_at, order_total_eur,
       event_ts AS touch_ts, session_id AS touch_session_id, channel AS touch_channel
FROM ({PLACEMENTS_SQL}) orders LEFT JOIN ({CLEAN_EVENTS_SQL}) events
    ON orders.customer_id = events.customer_id AND event_ts BETWEEN placed_at - INTERVAL 168 HOUR AND placed_at
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY event_ts DESC, session_id DESC NULLS LAST, channel DESC NULLS LAST) = 1
"""
