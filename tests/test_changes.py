"""Test CDC change logs, both processed in a single pass and merged incrementally."""

import random
from dataclasses import replace
from functools import partial

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from furrowlake import ChangeLog, CurrentTable, HistoryTable, Lakehouse, run_flows
from furrowlake.bronze.backfill import THREE_RUNS, replay
from furrowlake.operators.changes import diff_snapshots, consolidate_edits
from furrowlake.operators.sieve import KeySieve
from furrowlake.session import run_concurrently, create_small_dataframe
from furrowlake.silver.orders import order_history_table, order_history_flow
from furrowlake.sources.exports import ORDER_CHANGES
from furrowlake.storage.folders import Folder
from furrowlake.streaming import keyed_tables
from tests.brute_force import build_scd2_history
from tests.support import assert_rows_equal, list_data_files, sample_data_dir

SCHEMA = "key string, position int, gone boolean, value int"
CHANGE_LOG = ChangeLog(
    keys=["key"], sequence_by="position", values=["value"], deletes="gone"
)
CHANGE = st.tuples(
    st.sampled_from("abc"),
    st.integers(0, 6),
    st.sampled_from([False, False, True]),
    st.integers(0, 2),
)

# Every example runs Spark jobs, so shrinking a failure would take minutes.
SPARK_HYPOTHESIS_SETTINGS = settings(deadline=None, phases=[Phase.generate])


class CdcTables:
    """An SCD Type 2 history table and a current-state table built from the same change log."""

    def __init__(self, lake):
        self.spark = lake.spark
        self.history = HistoryTable(lake, lake.silver.table("history"), CHANGE_LOG)
        self.current = CurrentTable(lake, lake.silver.table("current"), CHANGE_LOG)
        for keyed_table in (self.history, self.current):
            keyed_table.flow(create_small_dataframe(self.spark, [], SCHEMA))

    def merge(self, changes, token):
        batch_df = create_small_dataframe(self.spark, changes, SCHEMA)
        run_concurrently(
            self.spark,
            lambda keyed_table: keyed_table.merge(batch_df, token),
            [self.history, self.current],
        )

    def assert_holds(self, changes):
        versions = build_scd2_history(changes)
        current_versions = [version[:3] for version in versions if version[3] is None]
        assert_rows_equal(self.history.table.read(), versions)
        assert_rows_equal(self.current.table.read(), current_versions)
        assert_rows_equal(
            consolidate_edits(self.current.edits.appended_after("")),
            [(*version, 1) for version in current_versions],
        )


def test_handles_late_changes_duplicates_and_deletes(spark, slicing):
    changes = [
        *[
            ("late", 1, False, 10),
            ("late", 3, False, 30),
            ("late", 2, False, 20),
            ("late", 3, False, 30),
        ],
        *[("deleted", 1, False, 5), ("deleted", 2, True, 5)],
        *[("revived", 2, True, 7), ("revived", 1, False, 7), ("revived", 3, False, 8)],
        *[
            ("tied", 1, False, None),
            ("tied", 1, None, 1),
            ("tied", 2, False, 9),
            ("tied", 2, True, 0),
        ],
    ]
    changes_df = create_small_dataframe(spark, changes, SCHEMA)
    assert_rows_equal(
        CHANGE_LOG.history(changes_df),
        [
            *[("late", 10, 1, 2), ("late", 20, 2, 3), ("late", 30, 3, None)],
            *[
                ("deleted", 5, 1, 2),
                ("revived", 7, 1, 2),
                ("revived", 8, 3, None),
                ("tied", 1, 1, 2),
            ],
        ],
    )
    assert_rows_equal(
        CHANGE_LOG.current(changes_df), [("late", 30, 3), ("revived", 8, 3)]
    )


def test_skip_unchanged_still_creates_new_version_for_reverted_value(spark, slicing):
    changes = [
        ("a", sequence, False, value)
        for sequence, value in enumerate([None, None, 1, 1, 1, 2, 2, 1, 1])
    ]
    history_df = replace(CHANGE_LOG, skip_unchanged=True).history(
        create_small_dataframe(spark, changes, SCHEMA)
    )
    assert_rows_equal(
        history_df,
        [("a", None, 0, 2), ("a", 1, 2, 5), ("a", 2, 5, 7), ("a", 1, 7, None)],
    )


@settings(SPARK_HYPOTHESIS_SETTINGS, max_examples=10)
@given(changes=st.lists(CHANGE, max_size=25))
def test_history_and_current_rows_match_scd2_reference(spark, changes):
    changes_df = create_small_dataframe(spark, changes, SCHEMA)
    history = build_scd2_history(changes)
    assert_rows_equal(CHANGE_LOG.history(changes_df), history)
    assert_rows_equal(
        CHANGE_LOG.current(changes_df),
        [version[:3] for version in history if version[3] is None],
    )


def test_diff_snapshots_detects_inserts_updates_and_deletes(spark):
    old_df = create_small_dataframe(
        spark, [(None, 1), ("same", None), ("gone", 3)], "key string, value int"
    )
    new_df = create_small_dataframe(
        spark, [(None, None), ("same", None), ("", 4)], "key string, value int"
    )
    assert_rows_equal(
        diff_snapshots(old_df, new_df, ["key"]),
        [(None, None, "update"), ("gone", 3, "delete"), ("", 4, "insert")],
    )


@settings(SPARK_HYPOTHESIS_SETTINGS, max_examples=3)
@given(
    batches=st.lists(st.lists(CHANGE, min_size=3, max_size=8), min_size=3, max_size=3)
)
def test_merge_result_is_independent_of_batching(spark, batches):
    tables = CdcTables(Lakehouse.scratch(spark))
    for batch_id, batch in enumerate(batches):
        tables.merge(batch, f"batch-{batch_id}")
    tables.assert_holds([change for batch in batches for change in batch])


def test_nearly_ordered_batches_resume_from_stored_rows(lake, monkeypatch):
    # A one-word bitmap causes many false positives, so keys that are not in the batch match too.
    monkeypatch.setattr(keyed_tables, "KeySieve", partial(KeySieve, words=1))
    rng = random.Random(5)
    tables = CdcTables(lake)
    all_changes = []
    for batch_id in range(4):
        sequences = rng.choices(range(3 * batch_id, 3 * batch_id + 5), k=80)
        batch = [
            (f"key {rng.randrange(90)}", sequence, rng.random() < 0.3, rng.randrange(3))
            for sequence in sequences
        ]
        tables.merge(batch, f"batch-{batch_id}")
        all_changes += batch
    tables.assert_holds(all_changes)


def test_deletes_persist_across_batches_and_can_empty_the_table(lake):
    tables, all_changes = CdcTables(lake), []
    batches = [
        [("a", 2, True, 0)],
        [("a", 1, False, 1), ("b", 3, False, 2)],
        [],
        [("b", 3, True, 0)],
    ]
    for batch_id, batch in enumerate(batches):
        tables.merge(batch, f"batch-{batch_id}")
        all_changes += batch
        tables.assert_holds(all_changes)


def test_incremental_run_is_append_only_with_bounded_write_amplification(spark):
    data_dir = sample_data_dir("sf0.01")
    files_by_run = [set()]
    for lake in replay(spark, data_dir, [ORDER_CHANGES], THREE_RUNS):
        run_flows([order_history_flow(lake)])
        files_by_run.append(list_data_files(lake))
    edits = order_history_table(lake).edits
    change_count = ORDER_CHANGES.read(spark, data_dir).filter(THREE_RUNS[-1]).count()
    assert files_by_run[-2] < files_by_run[-1]
    assert 0 < edits.read_batch(edits.batches()[-1]).count() < 2 * change_count


def test_late_change_does_not_reprocess_history_of_other_keys(lake, monkeypatch):
    tables, reprocessed_dfs = CdcTables(lake), []
    first_batch = [
        (key, sequence, False, sequence)
        for key in ("busy", "late")
        for sequence in range(1, 50)
    ]
    second_batch = [("busy", 50, False, 0), ("late", 0, False, 0)]
    tables.merge(first_batch, "first")

    def resumed_spy(new_facts, facts, stale, original_resumed=tables.history.resumed):
        reprocessed_dfs.append(original_resumed(new_facts, facts, stale))
        return reprocessed_dfs[0]

    monkeypatch.setattr(tables.history, "resumed", resumed_spy)
    tables.merge(second_batch, "second")
    assert_rows_equal(
        reprocessed_dfs[0].groupBy("key").count(), [("busy", 2), ("late", 50)]
    )
    tables.assert_holds(first_batch + second_batch)


def test_compaction_preserves_rows_and_allows_further_merges(lake):
    tables, all_changes = CdcTables(lake), []
    for batch_id in range(3):
        batch = [("a", batch_id, False, batch_id), (f"new {batch_id}", 0, False, 0)]
        tables.merge(batch, f"batch-{batch_id}")
        tables.assert_holds(all_changes := all_changes + batch)
        for keyed_table in (tables.history, tables.current):
            keyed_table.fold()
        tables.assert_holds(all_changes)
    assert tables.history.edits.read().count() == len(build_scd2_history(all_changes))
    CdcTables(replace(lake, prefix=f"again_{lake.prefix}")).assert_holds(all_changes)


@pytest.mark.parametrize("table", ["_log", "_edits"])
@pytest.mark.parametrize(
    "crash", ["before the receipt", "before the move", "after the move"]
)
def test_replay_recovers_from_crashed_merge(lake, monkeypatch, table, crash):
    tables = CdcTables(lake)
    original_move = Folder.move
    first_batch = [("a", 0, False, 0), ("bystander", 0, False, 0)]
    second_batch = [("a", 1, False, 1)]
    tables.merge(first_batch, "first")

    def failing_move(folder, name, new_name):
        should_fail = folder.path.endswith(table) and new_name.endswith(".json") == (
            crash == "before the receipt"
        )
        if not should_fail or crash == "after the move":
            original_move(folder, name, new_name)
        if should_fail:
            raise ConnectionError

    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(Folder, "move", failing_move)
        tables.merge(second_batch, "second")
    tables.assert_holds(first_batch)
    for _ in range(2):
        tables.merge(second_batch, "second")
    tables.assert_holds(first_batch + second_batch)
