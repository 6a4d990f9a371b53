from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from furrowlake.llm.frames import (
    RunningSum,
    run_materialized_steps,
    stored,
    assign_tiles,
)
from furrowlake.session import get_shared_dir
from tests.support import collect_rows


def is_on_disk(df) -> bool:
    return all(Path(unquote(urlparse(uri).path)).exists() for uri in df.inputFiles())


def test_stored_writes_to_shared_dir_without_changing_session_conf(spark):
    shared_dir = get_shared_dir(spark).partition(":")[2]
    original_conf = spark.conf.getAll
    assert all(shared_dir in uri for uri in stored(spark.range(5)).inputFiles())
    assert stored(spark.range(0)).count() == 0
    assert spark.conf.getAll == original_conf


def test_materialized_steps_keep_only_input_and_final_result(spark):
    input_df, tracked_dfs = stored(spark.range(3)), []

    def double_ids(df):
        tracked_dfs.extend([df, stored(df)])
        return tracked_dfs[-1].selectExpr("2 * id AS id")

    result_df = run_materialized_steps(
        input_df,
        [
            double_ids,
            lambda df: run_materialized_steps(df, [double_ids, double_ids]),
            double_ids,
        ],
    )
    assert sorted(collect_rows(result_df)) == [(0,), (16,), (32,)]
    assert [is_on_disk(df) for df in tracked_dfs] == [True] + [False] * 7


def test_failed_step_preserves_last_result_and_later_tables(spark):
    step_inputs = []

    def failing_step(df):
        step_inputs.append(df)
        raise OSError

    with pytest.raises(OSError):
        run_materialized_steps(spark.range(3), [lambda df: df, failing_step])
    later_df = stored(spark.range(3))
    run_materialized_steps(later_df, [lambda df: df] * 2)
    assert is_on_disk(step_inputs[0]) and is_on_disk(later_df)


def test_running_sum_accumulates_across_key_slices(spark):
    df = spark.range(500).select(
        when(col("id") % 3 > 0, "hot").alias("kind"), xxhash64(col("id") % 200), "id"
    )
    running_sum = RunningSum(
        df.toDF("kind", "draw", "id"), col("id"), key="kind", draw="draw", slice_bits=3
    )
    result_df = running_sum.added("sum", ties=["id"])
    for kind in ("hot", None):
        _, ids, sums = zip(
            *sorted(row[1:] for row in collect_rows(result_df) if row[0] == kind),
            strict=True
        )
        assert list(sums) == list(accumulate(ids[:-1], initial=0))


def test_hot_key_tiles_are_bounded_and_cover_each_pair_exactly_once(spark):
    df = spark.range(400).select(
        "id", (col("id") < 390).alias("key"), (col("id") % 4 == 0).alias("side")
    )
    tiles = defaultdict(lambda: ([], []))
    for row_id, key, side, tile in collect_rows(
        assign_tiles(
            df, "key", side="side", draw=xxhash64("id"), weight=lit(1), limit=30
        )
    ):
        tiles[key, tile][side].append(row_id)
    pairs = Counter(pair for sides in tiles.values() for pair in product(*sides))
    assert pairs == Counter(
        (a, b)
        for a in range(400)
        for b in range(0, 400, 4)
        if a % 4 and (a < 390) == (b < 390)
    )
    assert max(len(side) for sides in tiles.values() for side in sides) < 60
