"""Stream messages from topics into a bronze table, or relay them to another topic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from furrowlake.ingest.messages import decode, to_relay_messages, unwrap_envelope
from furrowlake.ingest.spec import FlowSpec, SecretLookup, SpecError
from furrowlake.ingest.stamps import Clock, with_ingestion_time
from furrowlake.session import create_small_dataframe
from furrowlake.sources.brokers import (
    ENVELOPE_SCHEMA,
    Broker,
    Options,
    ContinuousBroker,
)
from furrowlake.storage.folders import Folder
from furrowlake.storage.tables import Table
from furrowlake.streaming.flows import DirectFlow, Flow, Progress, supports_trigger


class TopicLoader:
    """Decodes new messages, preserving their envelope columns. The password is fetched each time the flow starts."""

    def __init__(
        self,
        spec: FlowSpec,
        table: Table,
        broker: Broker,
        secrets: SecretLookup,
        clock: Clock,
    ):
        self._source, self._sink = spec.source, spec.sink
        self._table = table
        self._broker = broker
        self._secrets = secrets
        self._clock = clock
        # Decode an empty DataFrame to validate the payload schema before connecting to the broker.
        empty_df = create_small_dataframe(table.spark, [], ENVELOPE_SCHEMA)
        self._fields = self._decoded(empty_df).columns[len(empty_df.columns) :]

    def flow(self, progress: Progress) -> Flow | DirectFlow:
        trigger = self._sink.schedule
        if not self._sink.topic:
            return Flow(
                progress, lambda: self._open(progress), self._store, trigger.arguments
            )
        if not isinstance(self._broker, ContinuousBroker):
            raise SpecError(
                "relaying needs a live broker; stored messages can only be read in batches"
            )
        if not supports_trigger(trigger.type):
            raise SpecError(
                f"PySpark {self._table.spark.version} has no {trigger.type} trigger"
            )
        return DirectFlow(
            progress, lambda: self._open_relay(progress), trigger.arguments
        )

    def _decoded(self, envelope_df: DataFrame) -> DataFrame:
        return decode(unwrap_envelope(envelope_df, self._source), self._source)

    def _subscribe(self, options: Options, progress: Progress) -> DataFrame:
        return self._decoded(
            self._broker.subscribe(options, Folder(self._table.spark, progress.folder))
        )

    def _stamped(self, df: DataFrame, ingested_at: datetime) -> DataFrame:
        return with_ingestion_time(
            df,
            ingested_at,
            self._sink.partition,
            position=len(df.columns) - len(self._fields),
        )

    def _open(self, progress: Progress) -> DataFrame:
        stream_df = self._subscribe(
            self._source.broker_options(self._secrets), progress
        )
        self._table.declare(self._stamped(stream_df, datetime.now(UTC)).schema)
        return stream_df

    def _store(self, batch_df: DataFrame, token: str) -> None:
        self._table.append_once(self._stamped(batch_df, self._clock()), token)

    def _open_relay(self, progress: Progress) -> DataStreamWriter:
        options = self._source.broker_options(self._secrets)
        messages_df = to_relay_messages(
            self._subscribe(options, progress), self._sink.topic, self._fields
        )
        output_mode = "update" if self._sink.schedule.type == "realTime" else "append"
        return self._broker.relay(messages_df, options).outputMode(output_mode)
