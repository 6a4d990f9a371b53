"""Backfill bronze from archived exports so that downstream layers are built the same way as from live data."""

from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, expr

from furrowlake.ingest.spec import Partition, Sink
from furrowlake.ingest.stamps import with_ingestion_time
from furrowlake.session import run_concurrently
from furrowlake.sources import exports
from furrowlake.sources.exports import Export
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.streaming.flows import Flow, Progress, run_flows

_MONTHLY_PARTITION = Partition("year_month")

BRONZE_SINKS = {
    exports.APP_EVENTS: Sink("events_raw", partition=_MONTHLY_PARTITION),
    exports.ORDER_CHANGES: Sink("orders_raw", partition=_MONTHLY_PARTITION),
    exports.SENSOR_READINGS: Sink("sensor_raw", partition=_MONTHLY_PARTITION),
    exports.INVENTORY_SNAPSHOTS: Sink("inventory_raw", partition=_MONTHLY_PARTITION),
    exports.PRODUCT_EXPORTS: Sink("products_raw"),
    exports.WEATHER_FORECASTS: Sink("weather_raw"),
}

# Ways to split the deliveries into runs, with one SQL predicate per run.
RunFilters = Sequence[str]
ONE_RUN = ("true",)
TWO_RUNS = ("drop_no <= 10", "drop_no > 10")
THREE_RUNS = ("drop_no < 6", "drop_no BETWEEN 6 AND 10", "drop_no > 10")

FlowFactory = Callable[[Lakehouse], Flow]


def attach_exports(lake: Lakehouse, data_dir: str, datasets: Sequence[Export]) -> None:
    """Register entire exports as read-only bronze tables without copying the data."""
    for dataset in datasets:
        lake.bronze.attach(
            BRONZE_SINKS[dataset].name,
            dataset.schema,
            dataset.glob(lake.spark, data_dir),
        )


def build_export_flow(lake: Lakehouse, data_dir: str, dataset: Export) -> Flow:
    """Build a flow that streams an export's new files into bronze.

    Progress is tracked per target table, so each file is read once.
    """
    sink = BRONZE_SINKS[dataset]
    stream_df = dataset.stream(lake.spark, data_dir)
    table = lake.bronze.table(sink.name, partition_by=sink.partition_column)
    table.declare(
        with_ingestion_time(stream_df, datetime.now(UTC), sink.partition).schema
    )

    def write_batch(batch: DataFrame, token: str) -> None:
        table.append_once(
            with_ingestion_time(batch, datetime.now(UTC), sink.partition), token
        )

    return Flow(Progress.of(table, lake.meta), lambda: stream_df, write_batch)


def replay(
    spark: SparkSession, data_dir: str, datasets: Sequence[Export], runs: RunFilters
) -> Iterator[Lakehouse]:
    """Create a lakehouse and yield it after loading each run's deliveries into bronze.

    Each row is assigned to the first run whose predicate it matches, so no row is written twice. With ``ONE_RUN``,
    the exports are read in place.
    """
    lake = Lakehouse.scratch(spark)

    def load_run(run_number: int, dataset: Export) -> None:
        first_matching_run = array_position(array(*map(expr, runs)), True)
        run_df = (
            dataset.read(spark, data_dir)
            .filter(runs[run_number - 1])
            .filter(first_matching_run == run_number)
        )
        build_export_flow(lake, data_dir, dataset).store(run_df, f"run-{run_number}")

    for run_number in range(1, len(runs) + 1):
        if runs == ONE_RUN:
            attach_exports(lake, data_dir, datasets)
        else:
            run_concurrently(spark, partial(load_run, run_number), datasets)
        yield lake


def backfill(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[Export],
    *stages: FlowFactory | Sequence[FlowFactory],
    runs: RunFilters = ONE_RUN,
) -> Lakehouse:
    """Build a new lakehouse from exports.

    Each run loads its deliveries, then executes the stages to completion in order; a stage is one flow or several
    concurrent flows. Flows are rebuilt for each run, so only persisted state carries over.
    """
    for lake in replay(spark, data_dir, datasets, runs):
        for stage in stages:
            run_flows(
                flow_factory(lake)
                for flow_factory in ([stage] if callable(stage) else stage)
            )
    return lake
