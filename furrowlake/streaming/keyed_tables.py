"""Tables maintained incrementally from a stream, with exact results for arbitrarily late data.

Watermarked state would drop late rows, and state without a watermark would keep the whole history on executors. State
is therefore stored in a table: each batch appends its facts to a log, the affected rows are recomputed, and the diff
is appended as edits. Rows of unaffected keys may be scanned, but are never shuffled or written.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from furrowlake.operators.changes import (
    WEIGHT,
    consolidate_edits,
    build_replacement_edits,
)
from furrowlake.operators.layout import repartition_by_day, build_day_filter
from furrowlake.operators.sieve import SINCE, KeySieve
from furrowlake.session import checkpoint_dataframe, create_small_dataframe
from furrowlake.storage.edited_tables import MergeOnReadTable
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import Table, TableKind
from furrowlake.streaming.flows import Flow, Progress

Transform = Callable[[DataFrame], DataFrame]


def fact_log(table: Table) -> Table:
    """Return the state table that holds a keyed table's fact log."""
    return table.namespace.table(f"{table.name}_log", TableKind.STATE)


class KeyedTable(MergeOnReadTable):
    """A table whose rows are computed by applying ``derive`` to all facts logged for each key.

    ``summarise`` reduces a batch to its facts. ``derive`` must process keys independently and return no duplicates.
    ``time`` optionally names a date or timestamp key column; files are then clustered by day, and a batch reads only
    the affected days. ``position`` optionally names a sequence column of the facts, whose per-key minimum in a batch
    is available to ``unsettled`` and ``resumed`` as ``SINCE``.
    """

    def __init__(
        self,
        lake: Lakehouse,
        table: Table,
        *,
        keys: Sequence[str],
        derive: Transform,
        summarise: Transform = lambda batch: batch,
        time: str | None = None,
        position: str | None = None,
    ):
        super().__init__(table)
        self.log = fact_log(table)
        self.progress = Progress.of(table, lake.meta)
        self._keys = keys
        self._time = time
        self._position = position
        self._summarise, self._derive = summarise, derive

    def flow(self, source: DataFrame) -> Flow:
        """Create the tables if needed and return a flow that merges the ``source`` stream into them."""
        if not self.table.exists():
            facts = self._summarise(
                create_small_dataframe(source.sparkSession, [], source.schema)
            )
            self.log.declare(facts.schema)
            self.declare(self._derive(facts).schema)
        return Flow(self.progress, lambda: source, self.merge)

    def merge(self, batch: DataFrame, token: str) -> None:
        """Merge one batch idempotently. Retrying with the same token only completes an interrupted merge."""
        if self.edits.finish(token):
            return
        batch_name = self.log.append_once(
            self._clustered(self._summarise(batch)), token
        )
        new_facts = self.log.read_batch(batch_name)
        is_first_batch = self.log.batches() == [batch_name]
        edits = (
            self._derive(new_facts).withColumn(WEIGHT, lit(1))
            if is_first_batch
            else self._edits_for(new_facts)
        )
        self.edits.append_once(self._clustered(edits), token)

    def rebuild(self, source_df: DataFrame) -> None:
        """Recompute the table with ``source_df`` as its complete input. Downstream streams receive the diff."""
        self.log.overwrite(self._clustered(self._summarise(source_df)))
        self.edits.append(
            self._clustered(
                consolidate_edits(
                    build_replacement_edits(
                        self.table.read(), self._derive(self.log.read())
                    )
                )
            )
        )

    def touched_keys(self, new_facts: DataFrame) -> DataFrame:
        """Return rows with the keys a batch can affect. Time-dependent tables override this to add more keys."""
        return new_facts

    def unsettled(self) -> Column:
        """Return a predicate for the stored rows of an affected key that a batch can change. Defaults to all rows."""
        return lit(True)

    def resumed(
        self, new_facts: DataFrame, facts: DataFrame, stale_df: DataFrame
    ) -> DataFrame:
        """Given all ``facts`` of the affected keys, return the input to recompute only the rows in ``stale_df``."""
        return facts

    def _clustered(self, df: DataFrame) -> DataFrame:
        return repartition_by_day(df, self._time) if self._time else df

    def _edits_for(self, new_facts: DataFrame) -> DataFrame:
        day_filter = (
            build_day_filter(new_facts, self._time) if self._time else lit(True)
        )
        key_filter = KeySieve(
            self.touched_keys(new_facts), self._keys, position=self._position
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            return key_filter.caught(df.filter(day_filter))

        stale_df = checkpoint_dataframe(
            self.pick(lambda edits: filter_affected(edits).filter(self.unsettled()))
        )
        recomputed_df = self._derive(
            self.resumed(new_facts, filter_affected(self.log.read()), stale_df)
        )
        return consolidate_edits(
            build_replacement_edits(stale_df.drop(SINCE), recomputed_df)
        )
