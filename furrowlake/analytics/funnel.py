"""Conversion funnel from session start to purchase."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from furrowlake.functions.columns import nulls_last
from furrowlake.operators.ordered import SLICE, SkewAwareWindow
from furrowlake.silver.events import CLEAN_EVENTS_SQL, read_exported_events

FUNNEL_STEPS = ("session_start", "view_product", "add_to_cart", "checkout", "purchase")


def compute_funnel_progress(
    events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Return the number of ``steps`` each session ``reached`` in order, and the channel of its first step.

    Funnel progress is a small state machine. Long sessions are split into bounded slices, each slice is evaluated from
    every possible initial state, and the results are composed in order. Timestamp ties are broken by step order.
    """
    step = array_position(lit(list(steps)), col("event_type")).cast("int")
    funnel_events = events.filter(
        col("session_id").isNotNull() & col("event_type").isin(*steps)
    ).withColumn("step", step)

    def advance_state(initial_state: Column) -> Column:
        return aggregate(
            "path",
            initial_state,
            lambda state, event: state + (event["step"] == state + 1).cast("int"),
        )

    slices = (
        SkewAwareWindow(funnel_events, ["session_id"], ["event_ts"])
        .sliced(funnel_events)
        .groupBy("session_id", SLICE)
        .agg(
            sort_array(collect_set(struct("event_ts", "step"))).alias("path"),
            F.min(
                when(col("step") == 1, struct("event_ts", *nulls_last("channel")))
            ).alias("opening"),
        )
        .withColumn(
            "outcomes", transform(sequence(lit(0), lit(len(steps))), advance_state)
        )
    )
    sorted_slices = sort_array(collect_list(struct(SLICE, "outcomes")))
    return slices.groupBy("session_id").agg(
        F.min("opening")["channel"].alias("channel"),
        aggregate(
            sorted_slices, lit(0), lambda state, slice_row: slice_row["outcomes"][state]
        ).alias("reached"),
    )


def compute_funnel_by_channel(
    events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Count the sessions that reached each step per channel, with the conversion rate from the first step."""
    step_metrics = (
        struct(
            lit(step_no).alias("step_no"),
            lit(step_name).alias("step_name"),
            count_if(col("reached") >= step_no).alias("sessions"),
            (count_if(col("reached") >= step_no) / count("*")).alias("share"),
        )
        for step_no, step_name in enumerate(steps, start=1)
    )
    started_sessions = compute_funnel_progress(events, steps).filter("reached > 0")
    return (
        started_sessions.groupBy("channel")
        .agg(array(*step_metrics).alias("stages"))
        .select("channel", inline("stages"))
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per channel at each step of the ordered funnel: start, view, cart, checkout and purchase."""
    return compute_funnel_by_channel(read_exported_events(spark, data_dir))


FUNNEL_BY_CHANNEL_SQL = f"""
WITH RECURSIVE moves AS (
    SELECT *, list_position({list(FUNNEL_STEPS)}, event_type) AS step
    FROM ({CLEAN_EVENTS_SQL}) WHERE session_id IS NOT NULL
), reached AS (
    SELECT session_id, first(channel ORDER BY event_ts, channel NULLS LAST) AS channel, step, min(event_ts) AS since
    FROM moves WHERE step = 1 GROUP BY session_id, step
    UNION ALL
    SELECT moves.session_id, reached.channel, moves.step, min(event_ts)
    FROM reached JOIN moves ON moves.session_id = reached.session_id AND moves.step = reached.step + 1
    WHERE event_ts >= since GROUP BY ALL
)
SELECT channel, step_no, {list(FUNNEL_STEPS)}[step_no] AS step_name, count(*) FILTER (step = step_no) AS sessions,
       sessions / count(*) FILTER (step = 1) AS share
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step_no FROM reached) GROUP BY channel, step_no
"""
