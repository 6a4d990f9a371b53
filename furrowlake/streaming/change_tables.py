"""Tables maintained from a CDC stream as current state (SCD type 1) or history (SCD type 2).

Their logs retain tombstones, so an older change that arrives late cannot restore a deleted key. Everything before a
key's earliest change in a batch is already reflected in its stored rows, so late data for other keys never causes a
hot key's history to be recomputed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from furrowlake.functions.columns import column, collect_as_literal
from furrowlake.operators.changes import DELETED, END_AT, START_AT, ChangeLog
from furrowlake.operators.sieve import SINCE
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import Table
from furrowlake.streaming.keyed_tables import KeyedTable, Transform


class _ChangeTable(KeyedTable):
    def __init__(
        self,
        lake: Lakehouse,
        table: Table,
        changes: ChangeLog,
        summarise: Transform,
        derive: Transform,
    ):
        super().__init__(
            lake,
            table,
            keys=changes.keys,
            position=changes.sequence_by,
            summarise=summarise,
            derive=derive,
        )
        self._changes = changes

    def resumed(
        self, new_facts: DataFrame, facts: DataFrame, stale_df: DataFrame
    ) -> DataFrame:
        """Return each key's log entries from its earliest new change on, seeded with its stored row as prior state."""
        sequence = column(self._changes.sequence_by)
        seed_df = stale_df.withColumnRenamed(
            START_AT, self._changes.sequence_by
        ).withColumn(DELETED, lit(False))
        # The literal bound is redundant, but it can be pushed down to Parquet to skip files from older batches.
        recent_df = facts.filter(
            (sequence >= col(SINCE))
            & (sequence >= collect_as_literal(new_facts, F.min(sequence)))
        )
        return self._changes.entries(seed_df.filter(sequence < col(SINCE))).union(
            self._changes.entries(recent_df)
        )


class CurrentTable(_ChangeTable):
    """An SCD type 1 table with the latest values for each non-deleted key."""

    def __init__(self, lake: Lakehouse, table: Table, changes: ChangeLog):
        super().__init__(lake, table, changes, changes.latest, changes.current)


class HistoryTable(_ChangeTable):
    """An SCD type 2 table with one row per version of each key. Late changes are inserted in sequence order."""

    def __init__(self, lake: Lakehouse, table: Table, changes: ChangeLog):
        super().__init__(lake, table, changes, changes.entries, changes.history)

    def unsettled(self) -> Column:
        return isnull(END_AT) | (col(END_AT) >= col(SINCE))
