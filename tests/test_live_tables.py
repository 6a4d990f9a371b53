"""Tests for how live tables handle late-arriving rows across incremental runs."""

from datetime import timedelta
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from furrowlake import FlowsFailed, run_flows
from furrowlake.bronze.backfill import BRONZE_SINKS
from furrowlake.live.abandoned_carts import abandoned_carts_flow
from furrowlake.live.customer_figures import live_customers_flow
from furrowlake.live.event_dedup import distinct_events_flow
from furrowlake.live.frost_alerts import frost_alerts_flow
from furrowlake.live.purchase_matches import (
    TIME_BUCKET_COLUMN,
    match_purchases,
    purchase_matches_flow,
)
from furrowlake.live.status_totals import status_totals_flow
from furrowlake.live.visits import visits_flow
from furrowlake.session import create_small_dataframe
from furrowlake.silver.event_repair import replay_quarantine
from furrowlake.silver.events import curated_events_flow
from furrowlake.silver.orders import order_history_flow
from furrowlake.sources.exports import APP_EVENTS, ORDER_CHANGES, SENSOR_READINGS
from furrowlake.storage.tables import Table
from tests.support import assert_rows_equal, at


def timestamp_at_minute(minute):
    """Return a timestamp offset in minutes from 2025-12-31 23:55, so that test cases cross a day boundary."""
    return at("2025-12-31 23:55") + timedelta(minutes=minute)


def make_event(minute, event_type="view_product", **overrides):
    event_ts = timestamp_at_minute(minute).isoformat()
    return {
        "event_ts": event_ts,
        "event_type": event_type,
        "customer_id": "C1",
        "session_id": "S1",
        **overrides,
    }


def make_change(sequence_num, op_type, **overrides):
    order = {
        "order_id": "O1",
        "customer_id": "C1",
        "sales_channel": "app",
        "order_total_eur": Decimal(10),
    }
    return {
        **order,
        "sequence_num": sequence_num,
        "op_type": op_type,
        "op_ts": timestamp_at_minute(sequence_num),
        **overrides,
    }


def make_reading(minute, temperature):
    metadata = {
        "sensor_id": "P1",
        "field_id": "F1",
        "event_ts": timestamp_at_minute(minute),
    }
    return {**metadata, "temperature": temperature, "humidity": 50, "ph": 7}


def append_to_bronze(lake, dataset, *records):
    schema = StructType.fromDDL(dataset.schema)
    df = create_small_dataframe(
        lake.spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )
    lake.bronze.table(BRONZE_SINKS[dataset].name).declare(schema).append(df)


def run_flow_and_read(lake, flow_factory, layer="gold"):
    flow = flow_factory(lake)
    run_flows([flow])
    return getattr(lake, layer).table(flow.progress.name).read()


def test_deduplicates_events_across_runs_and_timestamp_formats(lake):
    append_to_bronze(lake, APP_EVENTS, make_event(0), make_event(0))
    assert run_flow_and_read(lake, distinct_events_flow, "silver").count() == 1
    append_to_bronze(
        lake,
        APP_EVENTS,
        make_event(0, event_ts="2026-01-01T00:55:00+01:00"),
        make_event(0, channel="ios"),
    )
    assert_rows_equal(
        run_flow_and_read(lake, distinct_events_flow, "silver").select("channel"),
        [(None,), ("ios",)],
    )


def test_late_event_merges_two_visits(lake):
    append_to_bronze(
        lake, APP_EVENTS, make_event(0), make_event(60, "purchase"), make_event(91)
    )
    assert run_flow_and_read(lake, visits_flow).count() == 3
    append_to_bronze(lake, APP_EVENTS, make_event(30))
    assert_rows_equal(
        run_flow_and_read(lake, visits_flow),
        [
            ("C1", timestamp_at_minute(0), timestamp_at_minute(60), 3, 1),
            ("C1", timestamp_at_minute(91), timestamp_at_minute(91), 1, 0),
        ],
    )


def test_abandoned_cart_is_emitted_on_event_time_timeout_and_retracted_by_late_purchase(
    lake,
):
    append_to_bronze(
        lake,
        APP_EVENTS,
        make_event(0, "add_to_cart", product_id="P1"),
        make_event(60, session_id="S2"),
    )
    assert_rows_equal(run_flow_and_read(lake, abandoned_carts_flow), [])
    append_to_bronze(lake, APP_EVENTS, make_event(61, session_id=None))
    assert_rows_equal(
        run_flow_and_read(lake, abandoned_carts_flow),
        [("S1", "C1", timestamp_at_minute(0), 1)],
    )
    append_to_bronze(lake, APP_EVENTS, make_event(60, "purchase"))
    assert_rows_equal(run_flow_and_read(lake, abandoned_carts_flow), [])


def test_carts_time_out_on_retry_when_run_crashes_after_log_write(lake, monkeypatch):
    append_to_bronze(
        lake,
        APP_EVENTS,
        make_event(-90, "add_to_cart", session_id="S0"),
        make_event(0, "add_to_cart"),
    )
    run_flow_and_read(lake, abandoned_carts_flow)
    append_to_bronze(lake, APP_EVENTS, make_event(500, session_id="S2"))
    with monkeypatch.context() as patcher, pytest.raises(FlowsFailed):
        patcher.setattr(Table, "read_batch", Mock(side_effect=ConnectionError))
        run_flow_and_read(lake, abandoned_carts_flow)
    assert_rows_equal(
        run_flow_and_read(lake, abandoned_carts_flow).select("session_id"),
        [("S0",), ("S1",)],
    )


def test_late_order_retracts_unmatched_purchase(lake):
    append_to_bronze(lake, APP_EVENTS, make_event(0, "purchase"))
    append_to_bronze(
        lake,
        ORDER_CHANGES,
        make_change(11, "I", order_id="too late"),
        make_change(-1, "I", order_id="too early"),
    )
    assert_rows_equal(
        run_flow_and_read(lake, purchase_matches_flow).select(
            "purchase_ts", "order_id"
        ),
        [(timestamp_at_minute(0), None)],
    )
    append_to_bronze(lake, ORDER_CHANGES, make_change(10, "I"))
    assert_rows_equal(
        run_flow_and_read(lake, purchase_matches_flow).select(
            "purchase_ts", "order_id"
        ),
        [(timestamp_at_minute(0), "O1")],
    )


def test_pairs_in_skewed_time_bucket_are_distributed_across_tasks(spark):
    timestamps = [
        timestamp_at_minute(0) + timedelta(seconds=second) for second in range(200)
    ]
    rows = [
        ("C1", timestamp_at_minute(0), *row)
        for ts in timestamps
        for row in ((ts, None, None), (None, str(ts), timestamp_at_minute(5)))
    ]
    schema = f"customer_id string, {TIME_BUCKET_COLUMN} timestamp, purchase_ts timestamp, order_id string, order_ts timestamp"
    pairs_df = match_purchases(
        create_small_dataframe(spark, rows, schema), pairs_per_task=500
    )
    partition_sizes = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == pairs_df.distinct().count() == 200**2
    assert max(partition_sizes) < 3 * 200**2 / spark.sparkContext.defaultParallelism


def test_late_warm_reading_splits_frost_alert(lake):
    append_to_bronze(
        lake,
        SENSOR_READINGS,
        make_reading(0, 1),
        make_reading(1, 0),
        make_reading(2, 1.9),
        make_reading(10, -3),
    )
    assert_rows_equal(
        run_flow_and_read(lake, frost_alerts_flow),
        [("P1", timestamp_at_minute(1), None, 3, -3.0)],
    )
    append_to_bronze(lake, SENSOR_READINGS, make_reading(3, 2))
    expected = [
        ("P1", timestamp_at_minute(1), timestamp_at_minute(3), 2, 0.0),
        ("P1", timestamp_at_minute(10), None, 1, -3.0),
    ]
    assert_rows_equal(run_flow_and_read(lake, frost_alerts_flow), expected)


def test_updated_or_deleted_order_is_retracted_from_previous_customer_and_status_totals(
    lake,
):
    append_to_bronze(lake, APP_EVENTS)
    runs = [
        ([make_change(1, "I", order_status="created")], [("C1", 1)], [("created", 1)]),
        (
            [make_change(3, "U", order_status="paid", customer_id=None)],
            [(None, 1)],
            [("paid", 1)],
        ),
        ([make_change(4, "D"), make_change(2, "U")], [], []),
    ]
    for changes, expected_customers, expected_totals in runs:
        append_to_bronze(lake, ORDER_CHANGES, *changes)
        run_flows([order_history_flow(lake), curated_events_flow(lake)])
        assert_rows_equal(
            run_flow_and_read(lake, live_customers_flow).select(
                "customer_id", "total_orders"
            ),
            expected_customers,
        )
        assert_rows_equal(
            run_flow_and_read(lake, status_totals_flow).select(
                "order_status", "order_count"
            ),
            expected_totals,
        )


def test_deleting_latest_order_reverts_customer_metrics(lake):
    append_to_bronze(lake, APP_EVENTS, make_event(0))
    for changes in (
        [make_change(1, "I"), make_change(2, "I", order_id="O2")],
        [make_change(3, "D", order_id="O2")],
    ):
        append_to_bronze(lake, ORDER_CHANGES, *changes)
        run_flows([order_history_flow(lake), curated_events_flow(lake)])
        customers_df = run_flow_and_read(lake, live_customers_flow)
    assert_rows_equal(
        customers_df,
        [("C1", 1, 10, 10, timestamp_at_minute(1), 1, timestamp_at_minute(0))],
    )


def test_quarantine_replay_is_idempotent(lake):
    # The malformed timestamps are synthetic.
    repairable_events = [make_event(1, customer_id=None)] * 2 + [
        make_event(2, event_ts="01/02/2026 03:04:05")
    ]
    append_to_bronze(
        lake,
        APP_EVENTS,
        make_event(0),
        *repairable_events,
        make_event(3, event_ts="30/02/2026 03:04:05"),
    )
    for expected_recovered in (3, 0):
        assert replay_quarantine(lake).filter("recovered").count() == expected_recovered
        row_counts = [
            lake.silver.table(name).read().count()
            for name in ("events_curated", "events_quarantine")
        ]
        assert row_counts == [4, 1]
