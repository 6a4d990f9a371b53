"""Skew-tolerant lookup and temporal joins that scale with input size, avoiding a cross product on hot keys."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct

from furrowlake.functions.columns import column
from furrowlake.functions.times import shift_instant
from furrowlake.operators.ordered import SkewAwareWindow, max_before, sum_before
from furrowlake.session import checkpoint_dataframe


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small enough. Otherwise the null-safe condition forces a dedicated
    shuffle on both sides, which lets adaptive query execution (AQE) split a skewed key of ``df`` across tasks.
    """
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_conditions = [
        column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def as_of_join(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    known_from: str | Column,
    values: Sequence[str],
    still_holds: Column | None = None,
) -> DataFrame:
    """Join each row to the greatest ``values`` among its key's facts known as of ``at``, or nulls if none match.

    Values are compared in the order given, nulls lowest; put the fact's timestamp first to get the latest fact. The
    match is discarded unless it satisfies ``still_holds``, a condition on its values and ``at``. Null keys never match.
    Lookup times and facts are processed in one ordered scan, so rows are never joined to all their candidates.
    """
    fact_rows = facts.select(
        *keys, column(known_from).alias(at), struct(*values).alias("_fact")
    )
    lookup_times = df.select(*keys, at, lit(True).alias("_asked"))
    timeline = checkpoint_dataframe(
        fact_rows.unionByName(lookup_times, allowMissingColumns=True)
        .dropna(subset=[*keys, at])
        .groupBy(*keys, at)
        .agg(F.max("_fact").alias("_fact"), F.max("_asked").alias("_asked"))
    )
    matches = (
        SkewAwareWindow(timeline, keys, [at])
        .scan(timeline, _earlier=max_before("_fact"))
        .filter("_asked")
        .withColumn("_best", greatest("_fact", "_earlier"))
        .select(*keys, at, "_best.*")
    )
    return lookup_join(
        df, matches if still_holds is None else matches.filter(still_holds), [*keys, at]
    )


def trailing_sums(
    df: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    point_time: str,
    amounts: Mapping[str, Column],
    span: timedelta | None = None,
) -> DataFrame:
    """For each row, sum ``amounts`` over its key's points in ``[at - span, at)``, or all before ``at`` if no span.

    Each point is added to a running sum at its timestamp and subtracted one span later, so the cost per point is
    independent of window density. Use integers or decimals with a span: floating-point amounts do not cancel exactly.
    """

    def build_delta(timestamp: Column, sign: int) -> Column:
        signed_amounts = (
            (amount if sign > 0 else -amount).alias(name)
            for name, amount in amounts.items()
        )
        return struct(timestamp.alias(at), *signed_amounts)

    deltas = [build_delta(column(point_time), 1)] + (
        [build_delta(shift_instant(point_time, span), -1)] if span else []
    )
    lookup_times = df.select(*keys, at, lit(True).alias("_asked"))
    timeline = checkpoint_dataframe(
        points.select(*keys, inline(array(*deltas)))
        .unionByName(lookup_times, allowMissingColumns=True)
        .dropna(subset=[*keys, at])
        .groupBy(*keys, at)
        .agg(
            F.max("_asked").alias("_asked"),
            *(F.sum(name).alias(name) for name in amounts),
        )
    )
    running_sums = SkewAwareWindow(timeline, keys, [at]).scan(
        timeline, **{name: sum_before(name) for name in amounts}
    )
    return lookup_join(df, running_sums.filter("_asked").drop("_asked"), [*keys, at])
