"""Check jobs with no SQL equivalent against plain Python or an exact round trip, and estimates against exact values."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from furrowlake.analytics.browsing import VIEWS_SQL, product_navigation_rank
from furrowlake.analytics.estimates import (
    approx_active_customers,
    approx_order_value_quantiles,
)
from furrowlake.analytics.identities import customer_identity_clusters
from furrowlake.audits.profiles import approx_column_profile, approx_hot_keys
from furrowlake.bronze.topics import (
    JSON_TOPIC_SQL,
    bronze_avro_topics_ingest,
    ingest_framed_avro_topic,
    table_preview,
)
from furrowlake.silver.event_merge import events_multi_source_merge
from furrowlake.silver.event_publishing import publish_avro, publish_json
from furrowlake.silver.events import CLEAN_EVENTS_SQL, EVENT_FIELDS
from furrowlake.silver.orders import CURRENT_ORDERS_SQL
from tests.brute_force import (
    decode_avro_strings,
    components_of,
    parse_iso_timestamp,
    solve_page_rank,
)
from tests.support import assert_rows_equal, collect_rows, run_sql

FIELDS = ", ".join(EVENT_FIELDS)


@pytest.fixture
def select(rough_data):
    return lambda sql: collect_rows(run_sql(sql, rough_data))


@pytest.fixture
def published(select):
    """Return the clean events as they should appear in messages, with timezone-naive ISO timestamps."""
    return [
        (event_id, event_ts.replace(tzinfo=None).isoformat(), *rest)
        for event_id, event_ts, *rest in select(CLEAN_EVENTS_SQL)
    ]


def select_archived_messages(select, pattern):
    columns = "topic, msg_partition, msg_offset, msg_value"
    return select(
        f"SELECT {columns} FROM topic_messages WHERE regexp_full_match(topic, '{pattern}')"
    )


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_json_messages_round_trip_events(spark, rough_data, published):
    actual = [
        (topic, key, list(json.loads(value).items()), *rest)
        for topic, key, value, *rest in collect_rows(publish_json(spark, rough_data))
    ]
    expected = []
    for event in published:
        key = None if event[2] is None else event[2].encode()
        fields = list(zip(EVENT_FIELDS, event, strict=True))
        expected.append(("sensors-json", key, fields, "application/json", *event[:2]))
    assert_rows_equal(actual, expected)


def test_avro_messages_round_trip_events_without_nulls(spark, rough_data, published):
    messages = collect_rows(publish_avro(spark, rough_data))
    actual = [
        (topic, key, decode_avro_strings(value, 7), content_type)
        for topic, key, value, content_type in messages
    ]
    assert_rows_equal(
        actual,
        [
            ("sensors-avro", event[2].encode(), event, "avro/binary")
            for event in published
            if None not in event
        ],
    )


@pytest.mark.parametrize(
    ("ingest", "pattern", "prefix"),
    [
        (bronze_avro_topics_ingest, "sensors-a.*", 0),
        (ingest_framed_avro_topic, "events-framed", 5),
    ],
)
def test_avro_topics(spark, rough_data, select, ingest, pattern, prefix):
    unframed_messages = [
        (*position, value and value[prefix:])
        for *position, value in select_archived_messages(select, pattern)
    ]
    bronze_df = ingest(spark, rough_data).select(
        "_topic", "_partition", "_offset", "_value", *EVENT_FIELDS
    )
    assert_rows_equal(
        bronze_df,
        [
            (*message, *decode_avro_strings(message[-1], 7))
            for message in unframed_messages
        ],
    )


def test_table_preview(spark, rough_data, select):
    messages = select(
        f"SELECT _topic, _partition, _offset, _timestamp, _value FROM ({JSON_TOPIC_SQL})"
    )
    preview_rows = collect_rows(table_preview(spark, rough_data))
    assert (
        len(preview_rows)
        == len(set(preview_rows) & {(*message, len(messages)) for message in messages})
        == 10
    )


def test_merged_events(spark, rough_data, select):
    events_by_source = {
        "file": select(f"SELECT {FIELDS} FROM app_events"),
        "json": select(f"SELECT {FIELDS} FROM ({JSON_TOPIC_SQL})"),
        "avro": [
            decode_avro_strings(message[-1], 7)
            for message in select_archived_messages(select, "sensors-a.*")
        ],
    }
    candidates_by_id = defaultdict(list)
    for priority, (source, events) in enumerate(events_by_source.items()):
        for event in events:
            event_id, raw_ts, *rest = (value or None for value in event)
            if event_id and rest[1] and (event_ts := parse_iso_timestamp(raw_ts)):
                sort_key = (
                    priority,
                    event_ts,
                    [(value is None, value or "") for value in rest],
                )
                candidates_by_id[event_id].append(
                    (sort_key, (event_id, event_ts, *rest, source))
                )
    expected = [
        (*min(candidates)[1], len(candidates), len({row[-1] for _, row in candidates}))
        for candidates in candidates_by_id.values()
    ]
    assert_rows_equal(events_multi_source_merge(spark, rough_data), expected)


def test_identity_clusters(spark, rough_data, select):
    singletons = select(f"SELECT DISTINCT customer_id FROM ({CLEAN_EVENTS_SQL})")
    sessions = select(
        f"SELECT session_id, list(DISTINCT customer_id) FROM ({CLEAN_EVENTS_SQL}) GROUP BY ALL"
    )
    clusters = components_of(
        [*singletons, *(ids for session, ids in sessions if session is not None)]
    )
    sizes = Counter(clusters.values())
    expected = [
        (customer, cluster, sizes[cluster]) for customer, cluster in clusters.items()
    ]
    assert_rows_equal(customer_identity_clusters(spark, rough_data), expected)


def test_navigation_rank(spark, rough_data, select):
    views = sorted(select(VIEWS_SQL))
    edges = [(a[2], b[2]) for a, b in pairwise(views) if a[0] == b[0] and a[2] != b[2]]
    scores = solve_page_rank(sorted({view[2] for view in views}), Counter(edges))
    in_degrees = Counter(target for _, target in edges)
    expected = [
        (product, pytest.approx(score, rel=1e-3), in_degrees[product])
        for product, score in scores.items()
    ]
    assert sorted(collect_rows(product_navigation_rank(spark, rough_data))) == expected


def test_column_profile(spark, rough_data):
    events = pq.read_table(f"{rough_data}/app_events.parquet").to_pydict()
    profiles = collect_rows(approx_column_profile(spark, rough_data))
    assert [profile[0] for profile in profiles] == list(EVENT_FIELDS)
    for (
        name,
        row_count,
        null_count,
        blank_count,
        max_length,
        distinct_count,
    ) in profiles:
        values = [value for value in events[name] if value is not None]
        assert (row_count, row_count - null_count) == (len(events[name]), len(values))
        assert (blank_count, max_length) == (
            sum(not value.strip(" ") for value in values),
            max(map(len, values)),
        )
        assert is_within_tolerance(distinct_count, len(set(values)))


def test_hot_keys(spark, rough_data):
    events = pq.read_table(
        f"{rough_data}/app_events.parquet",
        columns=["customer_id", "session_id", "product_id"],
    )
    counts = Counter(
        (name, value)
        for name, values in events.to_pydict().items()
        for value in values
        if value is not None
    )
    estimates = {
        (name, value): estimate
        for name, value, estimate in collect_rows(approx_hot_keys(spark, rough_data))
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * len(events)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= 0.005 * len(events) and abs(
            estimate - counts[key]
        ) <= 0.0025 * len(events)


def test_active_customers(spark, rough_data, select):
    customers_by_day = dict(
        select(
            f"SELECT event_ts::DATE, list(customer_id) FROM ({CLEAN_EVENTS_SQL}) GROUP BY ALL"
        )
    )
    actual = collect_rows(approx_active_customers(spark, rough_data))
    assert_rows_equal(
        [row[:2] for row in actual],
        [(day, len(customers)) for day, customers in customers_by_day.items()],
    )
    for day, _, *estimates in actual:
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            active_customers = {
                customer
                for days_ago in range(window_days)
                for customer in customers_by_day.get(day - timedelta(days_ago), [])
            }
            assert is_within_tolerance(estimate, len(active_customers))


def test_order_value_quantiles(spark, rough_data, select):
    groups = defaultdict(list)
    for channel, total in select(
        f"SELECT sales_channel, order_total_eur FROM ({CURRENT_ORDERS_SQL}) ORDER BY 2"
    ):
        groups[False, channel].append(total)
        groups[True, None].append(total)
    actual = collect_rows(approx_order_value_quantiles(spark, rough_data))
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*group, percentile) for group in groups for percentile in (50, 90, 99)],
    )
    for all_channels, channel, percentile, count, total in actual:
        totals = groups[all_channels, channel]
        assert count == len(totals) and total in totals
        assert bisect_left(totals, total) <= (percentile / 100 + 0.005) * count + 1
        assert bisect_right(totals, total) >= (percentile / 100 - 0.005) * count - 1
