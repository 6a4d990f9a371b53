"""Merge-on-read tables. Edits are appended, so write cost scales with the change and no file is ever rewritten.

Inserts (``WEIGHT`` +1) and deletes (-1) are appended to the table ``<name>_edits``, which downstream flows can stream.
``<name>`` itself is a catalog view that applies subsequent deletes and inserts to a base snapshot.
The first batch serves as the base until ``fold`` compacts the edits into a new snapshot.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from furrowlake.functions.columns import quoted
from furrowlake.operators.changes import WEIGHT, consolidate_edits
from furrowlake.storage.tables import BATCH, KIND_PROPERTY, Table, TableKind, batch_name


class MergeOnReadTable:
    """The merged view ``table`` and its changelog ``edits``. The view never contains duplicate rows."""

    def __init__(self, table: Table):
        self.table = table
        self.edits = table.namespace.table(f"{table.name}_edits", TableKind.STATE)

    def declare(self, schema: StructType) -> None:
        self.edits.declare(StructType(list(schema)).add(WEIGHT, "integer"))
        self._define_view(
            "CREATE VIEW IF NOT EXISTS",
            f"TBLPROPERTIES ('{KIND_PROPERTY}' = '{self.table.kind}')",
        )

    def pick(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the rows selected by ``filter_fn``. Edits are filtered first, so only matching rows are shuffled."""
        return consolidate_edits(filter_fn(self.edits.read())).drop(WEIGHT)

    def fold(self) -> None:
        """Compact the current rows into a new base snapshot, so that reading the table is a plain scan again."""
        snapshot = self.edits.last_snapshot()
        if sum(batch >= snapshot for batch in self.edits.batches()) > 1:
            self.edits.add_snapshot(self.table.read().withColumn(WEIGHT, lit(1)))
        self._define_view("ALTER VIEW")

    def _define_view(self, command: str, properties: str = "") -> None:
        snapshot = self.edits.last_snapshot()
        base_end = f"{snapshot}-" if snapshot else batch_name(1)
        names = list(map(quoted, self.edits.read().drop(WEIGHT).columns))
        columns = ", ".join(names)
        join_condition = " AND ".join(f"base.{name} <=> net.{name}" for name in names)
        self.table.spark.sql(f"""
            {command} {self.table.identifier} {properties} AS
            WITH base AS (
                SELECT {columns} FROM {self.edits.identifier} WHERE {BATCH} >= '{snapshot}' AND {BATCH} < '{base_end}'
            ), net AS (
                SELECT {columns}, sum({WEIGHT}) AS {WEIGHT} FROM {self.edits.identifier}
                WHERE {BATCH} >= '{base_end}' AND {BATCH} LIKE '%-%' GROUP BY {columns}
            )
            SELECT * FROM base ANTI JOIN net ON {WEIGHT} < 0 AND {join_condition}
            UNION ALL
            SELECT {columns} FROM net WHERE {WEIGHT} > 0
            """)
