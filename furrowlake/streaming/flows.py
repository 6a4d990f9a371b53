"""Checkpointed streaming queries that run concurrently and report their outcomes."""

import inspect
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from furrowlake.session import PARQUET_SETTINGS
from furrowlake.storage.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FlowOutcome:
    """The result of a flow: the error that terminated it, if any, and the corrupt files it skipped."""

    flow: str
    error: Exception | None = None
    damaged_files: tuple[str, ...] = ()

    @property
    def status(self) -> str:
        return "finished" if self.error is None else "failed"


class FlowsFailed(RuntimeError):
    """Raised when any flow fails. ``outcomes`` covers all flows; successful flows are not rolled back."""

    def __init__(self, outcomes: Sequence[FlowOutcome]):
        super().__init__(
            "; ".join(
                f"{outcome.flow} failed: {outcome.error}"
                for outcome in outcomes
                if outcome.error
            )
        )
        self.outcomes = outcomes


@dataclass
class RunningFlow:
    """A handle to a started flow. ``query`` is None if it failed to start."""

    name: str
    query: StreamingQuery | None = None
    error: Exception | None = None
    stored_batches: int = 0
    damaged_files: Sequence[str] = ()

    def wait(self) -> FlowOutcome:
        """Block until the flow terminates and return its outcome."""
        if self.query is not None:
            try:
                self.query.awaitTermination()
            except StreamingQueryException as error:
                self.error = self.error or error
        outcome = FlowOutcome(self.name, self.error, tuple(self.damaged_files))
        for corrupt_file in outcome.damaged_files:
            log.warning(
                "Flow %s skipped all or part of the damaged file %s",
                self.name,
                corrupt_file,
            )
        log.info("Flow %s %s", self.name, outcome.status)
        return outcome

    def catch_up(self) -> None:
        """Block until a flow with a processing-time trigger has written all available data."""
        if self.query is None:
            raise self.error
        batches_before = self.stored_batches
        self.query.processAllAvailable()
        # If no batch ran, the file listing that found nothing may have started before the latest data arrived.
        if self.stored_batches == batches_before:
            self.query.processAllAvailable()

    def stop(self) -> FlowOutcome:
        """Stop the flow. An interrupted micro-batch is replayed on restart."""
        if self.query is not None:
            self.query.stop()
        return self.wait()


@dataclass(frozen=True)
class Progress:
    """A flow's checkpoint location under ``meta``, identified by the schema and name of its target table."""

    meta: str
    schema: str
    name: str

    @classmethod
    def of(cls, table: Table, meta: str) -> "Progress":
        return cls(meta, table.namespace.name, table.name)

    @property
    def folder(self) -> str:
        return f"{self.meta}/checkpoints/{self.schema}.{self.name}"


@dataclass(frozen=True)
class DirectFlow:
    """A stream that writes directly to a built-in Spark sink."""

    progress: Progress
    writer: Callable[[], DataStreamWriter]
    trigger: Mapping[str, object]

    def start(self) -> RunningFlow:
        """Start from the checkpoint. Startup errors are returned in the result instead of being raised."""
        try:
            writer = (
                self.writer()
                .trigger(**self.trigger)
                .queryName(f"{self.progress.schema}__{self.progress.name}")
            )
            return RunningFlow(
                self.progress.name,
                writer.start(checkpointLocation=self.progress.folder),
            )
        except Exception as error:
            return RunningFlow(self.progress.name, error=error)


@dataclass(frozen=True)
class Flow:
    """A streaming source and its ``foreachBatch`` handler.

    ``store`` receives a micro-batch and an idempotency token that is stable across replays and otherwise unique,
    even after a checkpoint reset. By default the flow processes all available data and stops. ``damaged_files`` is a
    list to which ``store`` appends the corrupt files it skips.
    """

    progress: Progress
    source: Callable[[], DataFrame]
    store: Callable[[DataFrame, str], object]
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )
    damaged_files: Sequence[str] = ()

    def start(self) -> RunningFlow:
        """Start from the checkpoint. Startup errors are returned in the result instead of being raised."""
        flow_future: Future[RunningFlow] = Future()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            running_flow = flow_future.result()
            try:
                # A streaming query runs in a cloned session, so these settings do not affect the caller's session.
                for name, value in PARQUET_SETTINGS.items():
                    batch_df.sparkSession.conf.set(name, value)
                self.store(batch_df, f"{running_flow.query.id}-{batch_id}")
            except Exception as error:
                # Keep the original exception, because Spark propagates only its text.
                running_flow.error = error
                raise
            running_flow.stored_batches += 1

        def build_writer() -> DataStreamWriter:
            return self.source().writeStream.foreachBatch(write_batch)

        running_flow = DirectFlow(self.progress, build_writer, self.trigger).start()
        flow_future.set_result(replace(running_flow, damaged_files=self.damaged_files))
        return flow_future.result()


def supports_trigger(name: str) -> bool:
    """Return whether the installed PySpark version supports the named trigger."""
    return name in inspect.signature(DataStreamWriter.trigger).parameters


def append_flow(stream: DataFrame, target: Table, meta: str) -> Flow:
    """Create ``target`` if needed and return a flow that appends each row of ``stream`` to it exactly once."""
    return Flow(
        Progress.of(target.declare(stream.schema), meta),
        lambda: stream,
        target.append_once,
    )


def run_flows(flows: Iterable[Flow | DirectFlow]) -> list[FlowOutcome]:
    """Start all flows and wait for them to terminate, then raise ``FlowsFailed`` if any failed."""
    running_flows = [flow.start() for flow in list(flows)]
    outcomes = [flow.wait() for flow in running_flows]
    if errors := [outcome.error for outcome in outcomes if outcome.error]:
        raise FlowsFailed(outcomes) from errors[0]
    return outcomes
