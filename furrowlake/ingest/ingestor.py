"""Run the flows defined in an ingestion spec to load append-only bronze tables."""

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from furrowlake.ingest.file_flows import FileLoader
from furrowlake.ingest.schemas import load_latest_schema, type_kind
from furrowlake.ingest.spec import (
    FileSource,
    FlowSpec,
    SecretLookup,
    Spec,
    SpecError,
    load_spec,
    parse_spec,
)
from furrowlake.ingest.stamps import Clock
from furrowlake.ingest.topic_flows import TopicLoader
from furrowlake.session import (
    batched_file_listings,
    run_concurrently,
    create_small_dataframe,
)
from furrowlake.sources.brokers import Broker, KafkaBroker
from furrowlake.sources.files import relative_landing_path
from furrowlake.storage.folders import Folder
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import Namespace
from furrowlake.streaming.flows import (
    DirectFlow,
    Flow,
    FlowOutcome,
    Progress,
    RunningFlow,
    run_flows,
)


def secret_from_environment(scope: str, key: str) -> str:
    """Read a secret from the environment variable ``<SCOPE>_<KEY>``."""
    env_var = re.sub(r"\W", "_", f"{scope}_{key}").upper()
    if env_var not in os.environ:
        raise LookupError(
            f"The secret {scope}/{key} is not set: define {env_var}, or pass another lookup."
        )
    return os.environ[env_var]


@dataclass
class Ingestor:
    """Loads one table per flow into ``catalog.schema``. Tables are external if ``location`` is set, otherwise managed.

    File patterns are relative to ``landing``. Each flow stores its checkpoint and inferred schema under ``meta``,
    so a run ingests only new data. Topics are read from ``broker``, which defaults to a live Kafka broker.
    Passwords are fetched from ``secrets`` when a flow starts, and ``clock`` supplies each batch's ingestion time.
    """

    spark: SparkSession
    catalog: str
    schema: str
    landing: str
    meta: str
    location: str | None = None
    broker: Broker | None = None
    secrets: SecretLookup = secret_from_environment
    clock: Clock = lambda: datetime.now(UTC)

    def __post_init__(self):
        self.broker = self.broker or KafkaBroker(self.spark)

    @classmethod
    def into(
        cls,
        lake: Lakehouse,
        landing: str | None = None,
        *,
        managed: bool = False,
        **kwargs,
    ) -> "Ingestor":
        """Create an ingestor for a lakehouse's bronze layer. ``landing`` defaults to ``<lake.root>/landing``."""
        bronze = lake.bronze
        location = None if managed else bronze.external_root
        landing = landing or f"{lake.root}/landing"
        return cls(
            lake.spark,
            bronze.catalog,
            bronze.name,
            landing,
            lake.meta,
            location,
            **kwargs,
        )

    @cached_property
    def namespace(self) -> Namespace:
        return Namespace(
            self.spark, self.schema, self.catalog, external_root=self.location
        )

    def run(self, spec: Spec) -> list[FlowOutcome]:
        """Validate the spec and run its flows concurrently to completion. Raises ``FlowsFailed`` if any fail."""
        with batched_file_listings(self.spark):
            return run_flows(self.flows(spec))

    def start(self, spec: Spec) -> list[RunningFlow]:
        """Validate the spec and start its flows without blocking."""
        return [flow.start() for flow in self.flows(spec)]

    def flows(self, spec: Spec) -> list[Flow | DirectFlow]:
        """Validate the entire spec, including its schemas, and build its flows without starting them."""
        flows = []
        for flow_spec in parse_spec(spec):
            try:
                flows.append(self._flow(flow_spec))
            except (PySparkException, ValueError, NotImplementedError) as error:
                raise SpecError(f"flow {flow_spec.sink.name}: {error}") from error
        return flows

    def read(self, name: str) -> DataFrame:
        """Read a flow's table, adding ``source_file`` if it was loaded from files."""
        df = self.namespace.table(name).read()
        return self.with_source_file(df) if "_file_path" in df.columns else df

    def with_source_file(self, df: DataFrame) -> DataFrame:
        """Add the ``source_file`` lineage column: the input file's path relative to the landing folder."""
        return df.withColumn(
            "source_file", relative_landing_path(Folder(self.spark, self.landing).path)
        )

    def report(self, outcomes: Sequence[FlowOutcome]) -> DataFrame:
        """Return one row per flow with its status, current table row count, error and skipped corrupt files."""

        def build_report_row(outcome: FlowOutcome) -> tuple:
            table = self.namespace.table(outcome.flow)
            row_count = table.read().count() if table.exists() else 0
            error_text = repr(outcome.error) if outcome.error else None
            return (
                outcome.flow,
                outcome.status,
                row_count,
                error_text,
                outcome.damaged_files,
            )

        schema = "flow string, status string, row_count bigint, error_text string, damaged_files array<string>"
        return create_small_dataframe(
            self.spark, run_concurrently(self.spark, build_report_row, outcomes), schema
        )

    def remembered_columns(self, flow_names: Sequence[str]) -> DataFrame:
        """Return one row per column of the flows' persisted schemas, with its ``kind`` and full ``data_type``."""
        rows = [
            (name, field.name, type_kind(field.dataType), field.dataType.simpleString())
            for name in flow_names
            for field in load_latest_schema(self._schema_folder(name)) or []
        ]
        return create_small_dataframe(
            self.spark,
            rows,
            "flow string, column_name string, kind string, data_type string",
        )

    def _schema_folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.meta}/schemas/{self.schema}.{name}")

    def _flow(self, spec: FlowSpec) -> Flow | DirectFlow:
        name = spec.sink.name
        table = self.namespace.table(name, partition_by=spec.sink.partition_column)
        if isinstance(spec.source, FileSource):
            loader = FileLoader(
                spec, table, self.landing, self._schema_folder(name), self.clock
            )
        else:
            loader = TopicLoader(spec, table, self.broker, self.secrets, self.clock)
        return loader.flow(Progress.of(table, self.meta))


def ingest_spec_file(
    spark: SparkSession,
    spec_file: str,
    *,
    catalog: str,
    schema: str,
    landing: str,
    meta: str,
    location: str | None = None,
    broker: Broker | None = None,
) -> DataFrame:
    """Run all flows in a JSON spec file and return ``Ingestor.report``. Raises ``SpecError`` or ``FlowsFailed``."""
    ingestor = Ingestor(spark, catalog, schema, landing, meta, location, broker)
    return ingestor.report(ingestor.run(load_spec(spark, spec_file)))
