"""SparkSession setup and utilities for shared storage, checkpointing, caching and concurrent actions."""

import atexit
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Parquet has no usable statistics for the default INT96 type, which prevents row group pruning on timestamps.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

RECOMMENDED_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Successive batches and flows run the same generated code. These two settings let them reuse the compiled classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 16

# Active overrides by (session ID, config key): the original value, followed by the value of each open context.
_overrides: dict[tuple[str, str], dict[object, object]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("furrowlake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings. Contexts in different threads may overlap and exit in any order."""
    session_id = spark._jsparkSession.sessionUUID()
    token = object()

    def apply_latest(key: str) -> None:
        *_, value = _overrides[session_id, key].values()
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

    with _overrides_lock:
        for key, value in settings.items():
            _overrides.setdefault(
                (session_id, key), {"original": spark.conf.get(key, None)}
            )[token] = value
            apply_latest(key)
    try:
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                del _overrides[session_id, key][token]
                apply_latest(key)
                if len(_overrides[session_id, key]) == 1:
                    del _overrides[session_id, key]


def batched_file_listings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily list files with about one task per core instead of one per file, unless already configured."""
    num_tasks = spark.conf.get(_LISTING_TASKS, None) or max(
        spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS
    )
    return configured(spark, {_LISTING_TASKS: num_tasks})


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a new temporary folder, which is removed when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="furrowlake-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path inside the shared directory."""
    return f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex[:12]}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result is cheap to reuse and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. flow results) via Arrow, so it has size statistics and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently so that straggler tasks in one Spark job do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
