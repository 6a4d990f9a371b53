"""Parquet tables in the session catalog with exactly-once batch appends.

Each batch is a separate partition, ``_batch=<number>-<token>``, so committing it takes one rename regardless of its
file count. A batch without a token is a snapshot, which supersedes all earlier batches. ``MATERIALIZED`` tables are
the exception: they have no batches and are fully overwritten.
"""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from furrowlake.functions.casts import widens_to
from furrowlake.functions.columns import quoted
from furrowlake.storage.folders import Folder

KIND_PROPERTY = "furrowlake.kind"
BATCH = "_batch"

# Marks a column that has not been written to any file yet, so its type can still change.
UNRESOLVED_TYPE_METADATA = {"comment": "only nulls so far"}

# By default a file stream skips files that are a week older than the newest one it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableKind(StrEnum):
    """A table's role, stored as a table property that audits use to discover tables. ``STATE`` holds flow state."""

    PLAIN = "PLAIN"
    STREAMING = "STREAMING_TABLE"
    MATERIALIZED = "MATERIALIZED_VIEW"
    STATE = "STATE"


def _sql_string_literal(text: str | None) -> str:
    """Format ``text`` as a SQL literal. Also escapes ``$``, because Spark expands ``${...}`` even inside quotes."""
    if text is None:
        return "NULL"
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


class Namespace:
    """A catalog schema, created if it does not exist. Does not change the session's current schema.

    If ``external_root`` is set, tables are external and located at ``external_root/<name>``. Otherwise they are
    managed, and ``managed_root`` sets the location of a newly created schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        catalog: str | None = None,
        *,
        external_root: str | None = None,
        managed_root: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.catalog = catalog or spark.catalog.currentCatalog()
        self.external_root = (
            Folder(spark, external_root).path if external_root else None
        )
        self.identifier = f"{quoted(self.catalog)}.{quoted(name)}"
        location = (
            f"LOCATION {_sql_string_literal(Folder(spark, managed_root).path)}"
            if managed_root
            else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.identifier} {location}")

    def table(
        self,
        name: str,
        kind: TableKind = TableKind.PLAIN,
        *,
        partition_by: str | None = None,
        cluster_by: Sequence[str | Column] = (),
    ) -> "Table":
        return Table(self, name, kind, partition_by, cluster_by)

    def attach(self, name: str, schema: str, pattern: str) -> None:
        """Register the Parquet files matching a glob as a plain external table, for read-only use."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table(name).identifier} ({schema}) USING parquet"
            f" LOCATION {_sql_string_literal(pattern)} TBLPROPERTIES ('{KIND_PROPERTY}' = '{TableKind.PLAIN}')"
        )


def batch_name(number: int, token: str | None = None) -> str:
    """Build a name that sorts by batch number, with a snapshot before other batches of the same number."""
    return f"{number:010d}" if token is None else f"{number:010d}-{token}"


def _is_appended_batch() -> Column:
    return col(BATCH).contains("-")


def _partition_clause(folder: str) -> str:
    """Convert a partition directory path to a SQL ``PARTITION`` clause."""
    pairs = (part.split("=") for part in folder.split("/"))
    values = {
        unquote(name): None if value == _NULL_PARTITION else unquote(value)
        for name, value in pairs
    }
    return f"PARTITION ({', '.join(f'{quoted(name)} = {_sql_string_literal(value)}' for name, value in values.items())})"


@dataclass
class Table:
    """A handle to a table that may not exist yet. Its kind and layout apply only when it is declared or written."""

    namespace: Namespace
    name: str
    kind: TableKind
    partition_by: str | None
    cluster_by: Sequence[str | Column]

    @property
    def spark(self) -> SparkSession:
        return self.namespace.spark

    @property
    def identifier(self) -> str:
        return f"{self.namespace.identifier}.{quoted(self.name)}"

    @cached_property
    def folder(self) -> Folder:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.identifier}").collect()
        return Folder(
            self.spark, {row.col_name: row.data_type for row in details}["Location"]
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return sorted(
            {folder.rpartition("=")[2] for folder in self._partition_folders()}
        )

    def last_snapshot(self) -> str:
        """Return the latest snapshot's name or, if there is none, an empty string, which sorts before every batch."""
        return max((batch for batch in self.batches() if batch.isdigit()), default="")

    def read(self) -> DataFrame:
        """Read the table's current rows, including those written by other sessions."""
        df = self._everything()
        return (
            df.filter(col(BATCH) >= self.last_snapshot()).drop(BATCH)
            if BATCH in df.columns
            else df
        )

    def read_batch(self, batch: str) -> DataFrame:
        return self._everything().filter(col(BATCH) == batch).drop(BATCH)

    def appended_after(self, batch: str) -> DataFrame:
        return (
            self._everything()
            .filter((col(BATCH) > batch) & _is_appended_batch())
            .drop(BATCH)
        )

    def stream(self, follower: Folder | None = None) -> DataFrame:
        """Read appended rows as a stream.

        Snapshots duplicate earlier rows and are skipped. A flow whose first run may follow an ``overwrite`` should pass
        its checkpoint folder as ``follower``, so that it starts from the latest snapshot as of that run.
        """
        df = self.spark.readStream.options(**MAX_FILE_AGE_OPTIONS).table(
            self.identifier
        )
        if BATCH not in df.columns:
            return df
        start = (
            follower.remember(f"start-of-{self.name}", self.last_snapshot)
            if follower
            else ""
        )
        return df.filter(
            (col(BATCH) == start) | ((col(BATCH) > start) & _is_appended_batch())
        ).drop(BATCH)

    def declare(self, schema: StructType) -> "Table":
        """Create the table, or evolve its schema by adding columns and widening types. No data files are rewritten."""
        schema = schema.toNullable()
        if self.exists():
            self._evolve(schema)
        else:
            self._create(schema)
        return self

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as a new batch. This is not idempotent, so flows use ``append_once``."""
        self.append_once(df, uuid.uuid4().hex)

    def append_once(self, df: DataFrame, token: str) -> str:
        """Append a batch exactly once, using ``token`` as the idempotency key, and return the batch name.

        The batch is staged in a hidden folder, recorded in a commit manifest and then moved into the table. Visible
        files are never replaced, so streaming readers see each row once. Spark's file sink gives the same guarantee,
        but cannot sort a batch, change schema between batches or share its table with a second flow.
        """
        return self.finish(token) or self._commit(
            df, token, batch_name(self._next_number(), token)
        )

    def finish(self, token: str) -> str | None:
        """Complete the commit of an already written batch and return its name, or None if it has no manifest."""
        if not self.folder.exists(f"_commits/{token}.json"):
            return None
        return self._publish(
            **json.loads(self.folder.read_text(f"_commits/{token}.json"))
        )

    def add_snapshot(self, df: DataFrame) -> str:
        """Commit ``df`` as a snapshot. The batches it supersedes are retained for streams that have not read them."""
        return self._commit(df, uuid.uuid4().hex, batch_name(self._next_number()))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite this unpartitioned table with ``df``, which may be derived from it.

        Let downstream streams catch up first: earlier batches are dropped from the catalog, and their files are moved
        to ``_superseded``.
        """
        if self.kind == TableKind.MATERIALIZED:
            self._arranged(df).to(self._everything().schema).write.insertInto(
                self.identifier, overwrite=True
            )
            return
        snapshot = f"{BATCH}={self.add_snapshot(df)}"
        superseded = [
            folder for folder in self._partition_folders() if folder < snapshot
        ]
        for folder in filter(self.folder.exists, superseded):
            self.folder.move(folder, f"_superseded/{folder}")
        if superseded:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} DROP {', '.join(map(_partition_clause, superseded))}"
            )

    def refresh(self, df: DataFrame) -> DataFrame:
        """Create or overwrite this unpartitioned table with ``df``, then read it back."""
        self.declare(df.schema).overwrite(df)
        return self.read()

    def _everything(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.identifier)
        return self.spark.table(self.identifier)

    def _partition_folders(self) -> list[str]:
        return [
            folder
            for (folder,) in self.spark.sql(
                f"SHOW PARTITIONS {self.identifier}"
            ).collect()
        ]

    def _next_number(self) -> int:
        return max(
            (int(batch.partition("-")[0]) + 1 for batch in self.batches()), default=0
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` and apply its clustering. Columns missing from a file read as null."""
        input_columns = {name.lower() for name in df.columns}
        resolved = (
            field.name
            for field in self._everything().schema
            if field.metadata != UNRESOLVED_TYPE_METADATA
        )
        df = df.select(
            *(quoted(name) for name in resolved if name.lower() in input_columns)
        )
        if not self.cluster_by:
            return df
        # Break ties by input partition ID so that a skewed key is still spread over several range partitions.
        ranged_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
            *self.cluster_by, "_origin"
        )
        return ranged_df.drop("_origin").sortWithinPartitions(*self.cluster_by)

    def _commit(self, df: DataFrame, token: str, batch: str) -> str:
        staging = f"_commits/{token}-{uuid.uuid4().hex[:8]}"
        self._arranged(df).write.parquet(
            f"{self.folder.path}/{staging}", partitionBy=self.partition_by
        )
        subdirs = self.folder.child(staging).glob("*=*") if self.partition_by else [""]
        manifest = {
            "batch": batch,
            "moves": {
                f"{staging}/{d}": f"{d}/{BATCH}={batch}".lstrip("/") for d in subdirs
            },
        }
        self.folder.create_text(f"_commits/{token}.json", json.dumps(manifest))
        return self._publish(**manifest)

    def _publish(self, batch: str, moves: dict[str, str]) -> str:
        """Move any remaining staged folders into place and register the batch's partitions without listing others."""
        for staged_dir in filter(self.folder.exists, moves):
            self.folder.move(staged_dir, moves[staged_dir])
        if partitions := " ".join(map(_partition_clause, moves.values())):
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD IF NOT EXISTS {partitions}"
            )
        return batch

    def _create(self, schema: StructType) -> None:
        location = self._external_location()
        partition_columns = [self.partition_by] if self.partition_by else []
        if self.kind != TableKind.MATERIALIZED:
            schema = StructType(list(schema)).add(BATCH, "string")
            partition_columns = [*partition_columns, BATCH]
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({schema.toDDL()}) USING parquet",
            (
                f"PARTITIONED BY ({', '.join(map(quoted, partition_columns))})"
                if partition_columns
                else ""
            ),
            f"LOCATION {_sql_string_literal(location)}" if location else "",
            f"TBLPROPERTIES ('{KIND_PROPERTY}' = '{self.kind}')",
        ]
        self.spark.sql(" ".join(clauses))
        if location and not self.folder.exists():
            self.folder.make()
        elif location and partition_columns:
            self.spark.catalog.recoverPartitions(self.identifier)

    def _external_location(self) -> str | None:
        """Return the table's location, or None if managed. Files left by a previous in-memory catalog are reused."""
        if self.namespace.external_root:
            return f"{self.namespace.external_root}/{self.name}"
        schema_dir = Folder(
            self.spark,
            self.spark.catalog.getDatabase(self.namespace.identifier).locationUri,
        )
        return (
            f"{schema_dir.path}/{self.name.lower()}"
            if schema_dir.exists(self.name.lower())
            else None
        )

    def _evolve(self, schema: StructType) -> None:
        existing = self._everything().schema
        widened = StructType(
            [
                schema[field.name] if field.name in schema.names else field
                for field in existing
            ]
        )
        written = StructType(
            [field for field in existing if field.metadata != UNRESOLVED_TYPE_METADATA]
        )
        # A materialized view is about to be overwritten, so its old files do not need to stay readable.
        if self.kind != TableKind.MATERIALIZED and not widens_to(written, widened):
            raise ValueError(
                f"{self.name} holds {written.toDDL()}, which cannot be read as {widened.toDDL()}."
            )
        if widened != existing:
            self._retype(widened)
        if new_fields := [
            field for field in schema if field.name not in existing.names
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )

    def _retype(self, schema: StructType) -> None:
        """Widen column types in the catalog. Spark SQL rejects this for Parquet, although the reader supports it."""
        data_schema = StructType(
            [field for field in schema if field.name not in (self.partition_by, BATCH)]
        )
        session = self.spark._jsparkSession
        identifier = (
            session.sessionState()
            .sqlParser()
            .parseTableIdentifier(f"{quoted(self.namespace.name)}.{quoted(self.name)}")
        )
        session.sessionState().catalog().alterTableDataSchema(
            identifier, session.parseDataType(data_schema.json())
        )
        self.spark.catalog.refreshTable(self.identifier)
