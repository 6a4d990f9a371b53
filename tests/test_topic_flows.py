"""Tests for ingesting topics into bronze. All malformed payloads, endpoints and passwords are synthetic."""

import json
import time

import pytest
from pyspark.sql.functions import format_string, lit

from furrowlake import FlowsFailed, Ingestor, SpecError
from furrowlake.ingest.messages import RELAYED_FROM_HEADER, get_header_text
from furrowlake.session import create_small_dataframe
from furrowlake.sources.brokers import ENVELOPE_SCHEMA, TableBroker
from furrowlake.streaming.flows import supports_trigger
from tests.avro_library import string_record
from tests.support import assert_rows_equal, at, collect_rows

EARLIEST_OFFSET_OPTIONS = {"startingOffsets": "earliest"}


class TopicFlowHarness:
    """Test harness that runs a single flow from a table-backed broker into the ``raw`` table."""

    def __init__(self, lake):
        self.broker = TableBroker(lake.silver.table("messages"))
        self.ingestor = Ingestor.into(lake, broker=self.broker)
        self._sent = 0

    def send(self, *payloads, topic="events", headers=None):
        indexed_payloads = enumerate(payloads, start=self._sent)
        rows = [
            (None, payload, topic, 0, offset, at("2026-01-01"), 0, headers)
            for offset, payload in indexed_payloads
        ]
        self.broker.table.append(
            create_small_dataframe(self.ingestor.spark, rows, ENVELOPE_SCHEMA)
        )
        self._sent += len(payloads)

    def run(self, **source):
        self.ingestor.run(flow(**source))
        return self.ingestor.read("raw")


class RateSourceBroker:
    """Fake broker backed by Spark's rate source and memory sink, both of which support continuous processing."""

    def __init__(self, spark):
        self._spark = spark

    def subscribe(self, options, progress):
        rate_df = self._spark.readStream.load(
            format="rate", rowsPerSecond=20, numPartitions=1
        )
        payload = format_string('{"id": %d, "undeclared": 1}', "value")
        envelope_df = rate_df.select(
            lit(b"key"), payload.cast("binary"), lit("ticks"), lit(0), "value"
        )
        return envelope_df.toDF("key", "value", "topic", "partition", "offset")

    def relay(self, messages_df, options):
        return messages_df.writeStream.format("memory")


def flow(sink=None, **source):
    defaults = {
        "format": "kafka",
        "messages": "json",
        "schema": "id int",
        "topic": "events",
        "options": EARLIEST_OFFSET_OPTIONS,
    }
    return {"source": {**defaults, **source}, "sink": {"name": "raw", **(sink or {})}}


def relay(trigger_type):
    return flow(
        {
            "topic": "typed-events",
            "trigger": {"type": trigger_type, "value": "200 milliseconds"},
        }
    )


@pytest.fixture
def topics(lake):
    return TopicFlowHarness(lake)


def test_writes_one_row_per_message_and_reruns_incrementally(topics):
    topics.send(b'{"id": 1, "extra": 2}', b'{"id": 1', b"", None)
    topics.send(b'{"id": 9}', topic="events-old")
    envelope_columns = [
        "_key",
        "_value",
        "_topic",
        "_partition",
        "_offset",
        "_timestamp",
        "_timestampType",
    ]
    assert topics.run().columns == [*envelope_columns, "_ingested_at", "id"]
    topics.send(b'{"id": 2}')
    for _ in range(2):
        assert_rows_equal(
            topics.run().select("_offset", "id"),
            [(0, 1), (1, None), (2, None), (3, None), (5, 2)],
        )


def test_topic_pattern_requires_full_match(topics):
    for topic in ("sensors-avro", "sensors-app", "old-sensors-avro", "Sensors-avro"):
        topics.send(b"{}", topic=topic)
    assert_rows_equal(
        topics.run(topic=None, pattern="sensors-a.*").select("_topic"),
        [("sensors-avro",), ("sensors-app",)],
    )


@pytest.mark.parametrize(
    ("source_format", "prefix"), [("kafka", b"\0\0\0\0\x2a"), ("event-hubs", b"")]
)
def test_avro_payloads_are_stored_without_schema_id(topics, source_format, prefix):
    topics.send(prefix + b"\x02a", prefix)
    bronze_df = topics.run(
        format=source_format, messages="avro", schema=string_record("id")
    )
    assert_rows_equal(bronze_df.select("_value", "id"), [(b"\x02a", "a"), (b"", None)])


def test_checkpoint_takes_precedence_over_starting_offsets(topics):
    topics.send(b"{}", b"{}", b"{}")
    topics.run(options={"startingOffsets": {"events": {"0": 2}}})
    topics.send(b"{}")
    assert_rows_equal(topics.run().select("_offset"), [(2,), (3,)])


def test_flow_starts_from_latest_offset_by_default(topics):
    topics.send(b"{}")
    topics.run(options={})
    topics.send(b"{}")
    assert_rows_equal(topics.run(options={}).select("_offset"), [(1,)])


def test_replay_rejects_unsupported_start_option(topics):
    with pytest.raises(FlowsFailed, match="startingtimestamp"):
        topics.run(options={"startingTimestamp": 0})


def test_duplicate_header_resolves_to_last_value(topics):
    topics.send(
        b"{}", headers=[("type", b"first"), ("type", b"last"), ("Type", b"other")]
    )
    bronze_df = topics.run(options={**EARLIEST_OFFSET_OPTIONS, "includeHeaders": True})
    assert_rows_equal(
        bronze_df.select(
            get_header_text("_headers", "type"), get_header_text("_headers", "absent")
        ),
        [("last", None)],
    )


def test_missing_secret_fails_only_affected_flow(topics):
    connection = {
        "servers": "broker.invalid:9093",
        "pass": {"scope": "made-up", "key": "missing"},
    }
    with pytest.raises(FlowsFailed, match="made-up/missing") as exc_info:
        topics.ingestor.run([flow({"name": "secured"}, connection=connection), flow()])
    assert [outcome.status for outcome in exc_info.value.outcomes] == [
        "failed",
        "finished",
    ]


def test_continuous_flow_relays_typed_messages_without_micro_batches(spark, lake):
    (running_flow,) = Ingestor.into(lake, broker=RateSourceBroker(spark)).start(
        relay("continuous")
    )
    assert running_flow.error is None
    try:
        deadline = time.monotonic() + 60
        while (
            spark.table(running_flow.query.name).count() < 3
            and running_flow.query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        outcome = running_flow.stop()
    relayed_df = spark.table(running_flow.query.name).select(
        "topic", "key", get_header_text("headers", RELAYED_FROM_HEADER), "value"
    )
    assert outcome.error is None
    assert [
        (*envelope, json.loads(value))
        for *envelope, value in collect_rows(relayed_df)[:3]
    ] == [
        ("typed-events", b"key", f"ticks/0/{offset}", {"id": offset})
        for offset in range(3)
    ]


def test_continuous_relay_requires_live_broker(topics):
    with pytest.raises(SpecError, match="live broker"):
        topics.ingestor.run(relay("continuous"))


@pytest.mark.skipif(supports_trigger("realTime"), reason="this PySpark has the trigger")
def test_rejects_trigger_unsupported_by_pyspark(spark, lake):
    with pytest.raises(SpecError, match="no realTime trigger"):
        Ingestor.into(lake, broker=RateSourceBroker(spark)).run(relay("realTime"))
