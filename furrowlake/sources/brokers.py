"""Message sources and sinks, backed by a Kafka-compatible broker or by tables that emulate one.

All brokers accept Spark's Kafka options, with lowercase keys, and return rows in Spark's Kafka envelope schema.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from furrowlake.session import create_small_dataframe
from furrowlake.sources.exports import TOPIC_MESSAGES
from furrowlake.storage.folders import Folder
from furrowlake.storage.tables import Table

ENVELOPE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int,"
    " headers array<struct<key:string,value:binary>>"
)

# Kafka's sentinel values for the earliest and latest offsets of a partition.
EARLIEST, LATEST = -2, -1

# Spark Kafka source options for selecting messages that replay does not support.
_UNSUPPORTED_REPLAY_OPTIONS = frozenset(
    {"assign", "startingtimestamp", "startingoffsetsbytimestamp"}
)

Options = Mapping[str, str]


class Broker(Protocol):
    """A streaming message source for topic flows."""

    def subscribe(self, options: Options, checkpoint_dir: Folder) -> DataFrame:
        """Stream the subscribed topics. ``checkpoint_dir`` belongs to the consuming flow."""


@runtime_checkable
class ContinuousBroker(Broker, Protocol):
    """A broker whose source and sink run without micro-batches, as the continuous and real-time triggers require."""

    def relay(self, messages: DataFrame, options: Options) -> DataStreamWriter:
        """Return a stream writer that publishes ``messages`` using the connection settings in ``options``."""


class MessageSink(Protocol):
    """A destination for published messages."""

    def send(self, messages: DataFrame) -> None:
        """Publish rows with ``key``, ``value``, ``topic`` and ``headers`` columns."""


class KafkaBroker:
    """A live broker accessed through Spark's Kafka connector. ``options`` are defaults that a flow can override."""

    def __init__(self, spark: SparkSession, options: Options | None = None):
        self._spark = spark
        self._options = options or {}

    def subscribe(self, options: Options, checkpoint_dir: Folder) -> DataFrame:
        return (
            self._spark.readStream.format("kafka")
            .options(**self._options)
            .options(**options)
            .load()
        )

    def send(self, messages: DataFrame) -> None:
        messages.write.format("kafka").options(**self._options).save()

    def relay(self, messages: DataFrame, options: Options) -> DataStreamWriter:
        connection_options = {
            name: value for name, value in options.items() if name.startswith("kafka.")
        }
        return (
            messages.writeStream.format("kafka")
            .options(**self._options)
            .options(**connection_options)
        )


@dataclass
class ArchiveBroker:
    """Replays stored messages. ``read`` and ``stream`` return the same envelope rows as a batch and as a stream."""

    read: Callable[[], DataFrame]
    stream: Callable[[], DataFrame]

    def subscribe(self, options: Options, checkpoint_dir: Folder) -> DataFrame:
        if unsupported := sorted(_UNSUPPORTED_REPLAY_OPTIONS.intersection(options)):
            raise ValueError(
                f"Stored messages cannot be read with {', '.join(unsupported)}. Use startingOffsets."
            )
        # As with Kafka, starting offsets are resolved once: on restart, checkpointed offsets override the options.
        offsets_json = checkpoint_dir.remember(
            "start-offsets.json", lambda: json.dumps(self._start_offsets(options))
        )
        messages = _filter_subscribed_topics(self.stream(), options)
        if offsets := json.loads(offsets_json):
            offsets_df = create_small_dataframe(
                messages.sparkSession,
                offsets,
                "topic string, partition int, _start bigint",
            )
            in_range = col("offset") >= coalesce("_start", "offset")
            messages = (
                messages.join(offsets_df, ["topic", "partition"], "left")
                .filter(in_range)
                .select(*messages.columns)
            )
        return (
            messages
            if options.get("includeheaders", "").lower() == "true"
            else messages.drop("headers")
        )

    def offsets_at(self, topic: str, timestamp: datetime) -> str:
        """Return ``startingOffsets`` JSON: each partition's first offset at or after ``timestamp``, else ``LATEST``."""
        first_offset = coalesce(
            F.min(when(col("timestamp") >= timestamp, col("offset"))), lit(LATEST)
        )
        offsets_df = (
            self.read()
            .filter(col("topic") == topic)
            .groupBy("partition")
            .agg(first_offset)
        )
        return json.dumps({topic: dict(offsets_df.collect())})

    def _start_offsets(self, options: Options) -> list[tuple[str, int, int]]:
        """Resolve ``startingOffsets`` to one offset per partition, omitting partitions that start at ``EARLIEST``."""
        offset_spec = options.get("startingoffsets", "latest").strip()
        if offset_spec.lower() == "earliest":
            return []
        resolved = defaultdict(
            lambda: LATEST if offset_spec.lower() == "latest" else EARLIEST
        )
        if offset_spec.lower() != "latest":
            for topic, offsets in json.loads(offset_spec).items():
                resolved.update(
                    {
                        (topic, int(partition)): offset
                        for partition, offset in offsets.items()
                    }
                )
        if not resolved or LATEST in resolved.values():
            end_offsets = (
                _filter_subscribed_topics(self.read(), options)
                .groupBy("topic", "partition")
                .agg(F.max("offset") + 1)
            )
            for topic, partition, end_offset in end_offsets.collect():
                if resolved[topic, partition] == LATEST:
                    resolved[topic, partition] = end_offset
        return [
            (*partition, offset)
            for partition, offset in resolved.items()
            if offset not in (EARLIEST, LATEST)
        ]


class TableBroker(ArchiveBroker):
    """A table-backed broker that supports both producing and consuming messages."""

    def __init__(self, table: Table, partitions: int = 8):
        super().__init__(table.read, table.stream)
        self.table = table.declare(StructType.fromDDL(ENVELOPE_SCHEMA))
        self._partitions = partitions

    def send(self, messages: DataFrame) -> None:
        """Append messages, hash-partitioned by key. Assigned offsets are unique but not contiguous."""
        (next_offset,) = self.read().agg(coalesce(F.max("offset") + 1, lit(0))).first()
        envelope = {
            "partition": pmod(F.hash("key"), self._partitions),
            "offset": monotonically_increasing_id() + next_offset,
            "timestamp": current_timestamp(),
            "timestampType": lit(0),
        }
        self.table.append(messages.withColumns(envelope))


def _filter_subscribed_topics(messages: DataFrame, options: Options) -> DataFrame:
    if "subscribe" in options:
        return messages.filter(
            col("topic").isin(
                [topic.strip() for topic in options["subscribe"].split(",")]
            )
        )
    return messages.filter(
        col("topic").rlike(rf"\A(?:{options['subscribepattern']})\z")
    )


def _to_kafka_envelope(archive_df: DataFrame) -> DataFrame:
    return archive_df.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        "topic",
        col("msg_partition").alias("partition"),
        col("msg_offset").alias("offset"),
        col("msg_ts").alias("timestamp"),
        col("msg_ts_type").alias("timestampType"),
        "headers",
    )


def create_archive_broker(spark: SparkSession, data_dir: str) -> ArchiveBroker:
    """Create a broker that replays the exported message archive without copying it."""
    return ArchiveBroker(
        lambda: _to_kafka_envelope(TOPIC_MESSAGES.read(spark, data_dir)),
        lambda: _to_kafka_envelope(TOPIC_MESSAGES.stream(spark, data_dir)),
    )
