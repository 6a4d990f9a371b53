"""Build current state (SCD type 1) and history (SCD type 2) from change logs, and derive changes from snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from furrowlake.functions.columns import column
from furrowlake.operators.ordered import SkewAwareWindow, lead_value, lag_value

START_AT = "__START_AT"
END_AT = "__END_AT"
DELETED = "_deleted"
WEIGHT = "_weight"


@dataclass(frozen=True)
class ChangeLog:
    """Rules for applying a change data capture (CDC) log. Results are independent of arrival order and duplicates.

    ``sequence_by`` orders the changes within a key, and ``deletes`` is a SQL condition that identifies deletes. Other
    columns outside ``keys`` and ``values`` are dropped. Ties on the sequence value go to a delete, then to the change
    with the greatest ``values``, with nulls sorting lowest. With ``skip_unchanged``, a change that repeats the
    previous values creates no new version, so history can be built from periodic full snapshots.
    """

    keys: Sequence[str]
    sequence_by: str
    values: Sequence[str]
    deletes: str = "false"
    skip_unchanged: bool = False

    def entries(self, changes: DataFrame) -> DataFrame:
        """Select the keys, sequence column, ``DELETED`` flag and values. All other methods also accept this schema."""
        is_deleted = (
            col(DELETED)
            if DELETED in changes.columns
            else expr(self.deletes).eqNullSafe(True)
        )
        return changes.select(
            *self.keys, self.sequence_by, is_deleted.alias(DELETED), *self.values
        )

    def winners(self, changes: DataFrame) -> DataFrame:
        """Deduplicate to one entry per key and sequence value, including deletes."""
        return (
            self.entries(changes)
            .groupBy(*self.keys, self.sequence_by)
            .agg(F.max(struct(DELETED, *self.values)).alias("_winner"))
            .select(*self.keys, self.sequence_by, "_winner.*")
        )

    def latest(self, changes: DataFrame) -> DataFrame:
        """Return the latest entry per key, including deletes. Partial aggregation reduces hot keys pre-shuffle."""
        latest_entry = F.max(struct(self.sequence_by, DELETED, *self.values))
        return (
            self.entries(changes)
            .groupBy(*self.keys)
            .agg(latest_entry.alias("_last"))
            .select(*self.keys, "_last.*")
        )

    def current(self, changes: DataFrame) -> DataFrame:
        """Return the latest values and sequence value for each key that is not deleted."""
        return (
            self.latest(changes)
            .filter(~col(DELETED))
            .select(*self.keys, *self.values, self.sequence_by)
        )

    def history(self, changes: DataFrame) -> DataFrame:
        """Return one row per version, valid from ``START_AT`` until ``END_AT``. A delete only closes a version."""
        deduplicated = self.winners(changes)
        window = SkewAwareWindow(deduplicated, self.keys, [self.sequence_by])
        if self.skip_unchanged:
            state = struct(DELETED, *self.values)
            deduplicated = window.scan(deduplicated, _before=lag_value(state)).filter(
                ~state.eqNullSafe(col("_before"))
            )
        return (
            window.scan(deduplicated, **{END_AT: lead_value(self.sequence_by)})
            .filter(~col(DELETED))
            .select(
                *self.keys,
                *self.values,
                column(self.sequence_by).alias(START_AT),
                END_AT
            )
        )


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current versions, whose ``END_AT`` is null."""
    return history.filter(col(END_AT).isNull())


def build_replacement_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Build edits that retract every row of ``old_df`` (``WEIGHT`` -1) and insert every row of ``new_df`` (+1)."""
    return old_df.withColumn(WEIGHT, lit(-1)).unionByName(
        new_df.withColumn(WEIGHT, lit(1))
    )


def consolidate_edits(edits: DataFrame) -> DataFrame:
    """Sum ``WEIGHT`` over identical rows and drop those with a net weight of zero."""
    data_cols = [column(name) for name in edits.columns if name != WEIGHT]
    return (
        edits.groupBy(*data_cols)
        .agg(F.sum(WEIGHT).cast("int").alias(WEIGHT))
        .filter(col(WEIGHT) != 0)
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two snapshots using null-safe equality and return one row per changed key, with its ``change_type``.

    An ``insert`` or ``update`` contains the new values; a ``delete`` contains the old values.
    """
    before, after = (
        snapshot.select(
            struct(*keys).alias("_key"), struct(*new_df.columns).alias(name)
        )
        for snapshot, name in ((old_df, "_old"), (new_df, "_new"))
    )
    change_type = (
        when(isnull("_old"), "insert")
        .when(isnull("_new"), "delete")
        .otherwise("update")
    )
    return (
        before.join(after, "_key", "full")
        .filter(~col("_old").eqNullSafe(col("_new")))
        .withColumn("_row", coalesce("_new", "_old"))
        .select("_row.*", change_type.alias("change_type"))
    )
