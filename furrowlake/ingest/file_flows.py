"""Ingest files from the landing zone into a bronze table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from furrowlake.ingest.schemas import SchemaTracker
from furrowlake.ingest.spec import SchemaEvolutionMode, FlowSpec
from furrowlake.ingest.stamps import Clock, with_ingestion_time
from furrowlake.operators.json_rows import RESCUE_SCHEMA
from furrowlake.sources.files import BATCH_LIMIT_OPTIONS, FILE_FORMATS
from furrowlake.storage.folders import Folder, escape_glob
from furrowlake.storage.tables import Table
from furrowlake.streaming.flows import Flow, Progress


class FileLoader:
    """Loads new files with lineage metadata and keeps the table schema in sync with the flow's schema."""

    def __init__(
        self, spec: FlowSpec, table: Table, landing: str, schemas: Folder, clock: Clock
    ):
        self._options = spec.source.options
        self._sink = spec.sink
        self._trigger = spec.sink.schedule.arguments
        if spec.sink.schedule.type == "once":
            # Avoid Spark's Trigger.Once, which would also remove the limit on file names collected per micro-batch.
            self._options = {
                name: value
                for name, value in self._options.items()
                if name not in BATCH_LIMIT_OPTIONS
            }
            self._trigger = {"availableNow": True}
        self._table = table
        self._pattern = f"{escape_glob(landing)}/{spec.source.path}"
        self._format = FILE_FORMATS[spec.source.format]
        self._rescues = spec.source.evolution == SchemaEvolutionMode.RESCUE
        self._partition_column = (
            spec.sink.partition.column if spec.sink.partition else None
        )
        self._tracker = SchemaTracker(spec.source, schemas, self._partition_column)
        self._clock = clock
        self._damaged: list[str] = []

    def flow(self, progress: Progress) -> Flow:
        return Flow(progress, self._open, self._store, self._trigger, self._damaged)

    def _open(self) -> DataFrame:
        # If the partition column has yet to be inferred, defer table creation until the first files arrive.
        if self._partition_column in (None, *self._tracker.schema.names):
            self._declare_table()
        return self._format.select(
            self._table.spark.readStream, self._pattern, self._options
        )

    def _store(self, batch_df: DataFrame, idempotency_token: str) -> None:
        files = self._format(batch_df, self._options)
        if (
            self._tracker.admit(files, lambda: files.backlog(self._pattern))
            or not self._table.exists()
        ):
            self._declare_table()
        if (df := files.rows(self._tracker.listed, self._rescues)) is not None:
            self._table.append_once(
                with_ingestion_time(df, self._clock(), self._sink.partition),
                idempotency_token,
            )
        self._damaged += files.damaged

    def _declare_table(self) -> None:
        rescue_fields = StructType.fromDDL(RESCUE_SCHEMA) if self._rescues else []
        lineage_fields = StructType.fromDDL(
            ", ".join(map(" ".join, self._format.lineage.items()))
        )
        fields = [*lineage_fields, *self._tracker.listed, *rescue_fields]
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
            for field in fields
        )
        empty_df = self._table.spark.range(0).select(*null_cols)
        self._table.declare(
            with_ingestion_time(
                empty_df, datetime.now(UTC), self._sink.partition
            ).schema
        )
