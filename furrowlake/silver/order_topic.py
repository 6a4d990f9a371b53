"""Consume order CDC records from a message topic instead of files."""

from furrowlake.bronze.topics import JSON_PAYLOADS_SQL
from furrowlake.functions.times import instant_sql
from furrowlake.ingest.ingestor import Ingestor
from furrowlake.ingest.spec import load_packaged_flow
from furrowlake.silver.orders import (
    ORDER_HISTORY_SQL,
    order_history_flow,
    quarantined_changes_flow,
)
from furrowlake.sources.brokers import Broker
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.streaming.flows import run_flows


def consume_change_topic(lake: Lakehouse, broker: Broker) -> None:
    """Ingest new messages into bronze, then merge them into the order history.

    Malformed messages decode to all-null rows and are quarantined.
    """
    Ingestor.into(lake, broker=broker).run(load_packaged_flow("topics", "orders_raw"))
    run_flows([order_history_flow(lake), quarantined_changes_flow(lake)])


TOPIC_ORDER_HISTORY_SQL = f"""
WITH order_changes AS (
    SELECT doc->>'order_id' AS order_id, doc->>'customer_id' AS customer_id, doc->>'order_status' AS order_status,
           doc->>'sales_channel' AS sales_channel,
           try_cast(doc->>'order_total_eur' AS DECIMAL(38, 10)) AS order_total_eur,
           try_cast(doc->>'item_count' AS BIGINT) AS item_count, doc->>'op_type' AS op_type,
           {instant_sql("(doc->>'op_ts')")} AS op_ts, try_cast(doc->>'sequence_num' AS BIGINT) AS sequence_num,
           NULL AS is_deleted, 0 AS drop_no
    FROM ({JSON_PAYLOADS_SQL}) WHERE topic = 'orders-cdc'
)
{ORDER_HISTORY_SQL}
"""
