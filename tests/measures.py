"""Helpers for inspecting Spark query plans and shuffle metrics in scalability tests."""

from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import patch

from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame


def capture_executed_frames(job: Callable[[], DataFrame]) -> list[DataFrame]:
    """Run a job and return the DataFrames it checkpointed, followed by its result."""
    with patch.object(
        ClassicFrame, "checkpoint", autospec=True, side_effect=ClassicFrame.checkpoint
    ) as checkpoint_spy:
        result_df = job()
    result_df.collect()
    return [*(call.args[0] for call in checkpoint_spy.call_args_list), result_df]


def final_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def find_broadcast_joins(job: Callable[[], DataFrame]) -> list[str]:
    """Run a job and return the physical plan line for each broadcast hash join."""
    lines = (
        line
        for df in capture_executed_frames(job)
        for line in final_plan(df).splitlines()
    )
    return [line for line in lines if "BroadcastHashJoin" in line]


def count_shuffled_rows(job: Callable[[], DataFrame]) -> int:
    """Run a job and count the shuffle records written by its checkpoints and result."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum(
        sum_shuffle_records(df._jdf.queryExecution().executedPlan())
        for df in capture_executed_frames(job)
    )
