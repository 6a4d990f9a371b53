"""Mix data sources using weights that change over the course of training.

A source's schedule gives its weight at evenly spaced knots from the start of training to the end, with linear
interpolation in between. Its integral is the source's cumulative demand: the number of words it should have supplied
by each point. Each source's documents are shuffled and repeated across epochs. A document is scheduled when demand
reaches its midpoint, and its training position is the total demand across all sources at that time.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from furrowlake.llm.arrays import map_texts, split_words
from furrowlake.llm.frames import (
    RunningSum,
    pack_row_struct,
    let,
    stored,
    unpack_row_struct,
)
from furrowlake.operators.joins import lookup_join
from furrowlake.operators.ordered import SkewAwareWindow, sum_before
from furrowlake.session import create_small_dataframe

Schedule = Sequence[float]
Schedules = Mapping[str | None, Schedule] | Sequence[Schedule]

# Average weights of 5, 2 and 1. Weight shifts from the first schedule to the last as training progresses.
DEFAULT_SCHEDULES = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.5, 0.5, 2.5))

# Decimal sums, unlike double sums, are order-independent, which keeps reruns deterministic.
_EXACT_DECIMAL_TYPE = "decimal(38,15)"


def word_count(text: str | Column) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return map_texts(text, lambda texts: pa.array(split_words(texts)[1]), "long")


def _exact_sum(values: Column) -> Column:
    return zeroifnull(F.sum(values.cast(_EXACT_DECIMAL_TYPE))).cast("double")


def _cumulative_integral(rates: Column) -> Column:
    """Return the cumulative trapezoidal integral of ``rates``, assuming unit spacing."""

    def integrate_to(rate: Column, index: Column) -> Column:
        return (
            aggregate(F.slice(rates, 1, index), lit(0.0), lambda acc, x: acc + x)
            + (rate - rates[0]) / 2
        )

    return transform(rates, integrate_to)


def _with_weights(sources: DataFrame, schedules: Schedules) -> DataFrame:
    """Add a ``weights`` column, which is null for sources without a schedule."""
    if isinstance(schedules, Mapping):
        rows = [
            (source, list(map(float, schedule)))
            for source, schedule in schedules.items()
        ]
        weights_df = create_small_dataframe(
            sources.sparkSession, rows, "source string, weights array<double>"
        )
        return lookup_join(sources, weights_df, ["source"])
    flagged = sources.withColumns(
        {"listed": isnotnull("source_size"), "unnamed": isnull("source")}
    )
    indexed = SkewAwareWindow(flagged, ["listed"], ["unnamed", "source"]).scan(
        flagged, place=sum_before(lit(1))
    )
    weights = lit(np.array(schedules, float).tolist())[
        (col("place") % len(schedules)).cast("int")
    ]
    return indexed.select(*sources.columns, weights.alias("weights"))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` size and its demand ``rate`` at each knot.

    The target is ``scale`` times the area under the source's weights, limited to its cap. Budget left unused by capped
    sources is redistributed by increasing the scale until no more sources reach their cap.
    """
    area = zeroifnull(array_max(_cumulative_integral(col("weights"))))
    cap = max_epochs * col("source_size")
    scale = 0.0
    while True:
        is_below_cap = scale * area < cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_below_cap, 0).otherwise(cap)
        )
        (next_scale,) = sources.agg(
            try_divide(remaining_budget, _exact_sum(when(is_below_cap, area)))
        ).first()
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    rate = transform("weights", lambda weight: weight * try_divide("target", area))
    return (
        sources.withColumn("target", least(scale * area, cap))
        .withColumn("rate", rate)
        .drop("weights")
    )


def _position(source_offset: Column, total_rates: list[float]) -> Column:
    """Return the total demand across all sources at the time the row's ``demand`` reaches ``source_offset``."""
    rate, demand = col("rate"), col("demand")
    total_rate = lit(total_rates)
    total_demand = _cumulative_integral(lit(total_rates))

    def interpolate(segment: Column) -> Column:
        remaining = source_offset - demand[segment]
        slope = rate[segment + 1] - rate[segment]
        # Solve rate * t + slope * t**2 / 2 = remaining, using the form that is also valid for a zero slope.
        end_rate = sqrt(greatest(rate[segment] ** 2 + 2 * slope * remaining, lit(0.0)))
        elapsed = zeroifnull(try_divide(2 * remaining, rate[segment] + end_rate))
        mean_rate = (
            total_rate[segment]
            + (total_rate[segment + 1] - total_rate[segment]) * elapsed / 2
        )
        return total_demand[segment] + elapsed * mean_rate

    knots_passed = F.size(
        F.filter(demand, lambda knot_demand: knot_demand < source_offset)
    )
    return let(least(knots_passed, lit(len(total_rates) - 1)) - 1, interpolate)


def schedule_documents(
    docs: DataFrame,
    schedules: Schedules = DEFAULT_SCHEDULES,
    *,
    size: Column | None = None,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    slice_bits: int = 12,
) -> DataFrame:
    """Compute how often and when each document in ``docs`` (``doc_id``, ``source``, ``text``) appears in training.

    ``schedules`` maps sources to schedules; sources missing from it are not sampled. A plain list is assigned
    round-robin to the sources in code point order, nulls last. A total of ``budget`` times the corpus size is split
    among sources by average weight, with each capped at ``max_epochs`` times its size. Documents are never split, so a
    source misses its target by at most half a document. ``size`` is the document size and defaults to the word count.

    Returns every row with ``size``, ``source_size``, the source's ``target``, the scheduled ``positions`` and their
    total size, ``taken``. These overwrite input columns of the same name. A null size is treated as 0, and documents
    of size 0 are never scheduled. Null is a valid source, and duplicate rows and null ids are ordinary documents.
    The result is deterministic, and empty input gives empty output. Any number of sources is supported; each source's
    running sum is computed in ``2 ** slice_bits`` slices.
    """
    weights = list(schedules.values() if isinstance(schedules, Mapping) else schedules)
    knot_counts = {len(schedule) for schedule in weights}
    if (
        len(knot_counts) != 1
        or min(knot_counts) < 2
        or not np.all(np.isfinite(weights) & (np.array(weights) >= 0))
    ):
        raise ValueError(
            "Schedules need the same number of weights, at least two, all finite and not negative."
        )
    sized_docs = pack_row_struct(
        docs,
        source=col("source").cast("string"),
        size=coalesce(word_count("text") if size is None else size, lit(0)).cast(
            "long"
        ),
        draw=xxhash64(lit(seed), "doc_id"),
        tie=xxhash64(*(name for name in ("doc_id", "text") if name in docs.columns)),
    )
    running_size = RunningSum(
        sized_docs, col("size"), key="source", draw="draw", slice_bits=slice_bits
    )
    weighted = stored(
        _with_weights(running_size.totals().toDF("source", "source_size"), schedules)
    )
    sources = _with_targets(weighted, budget, max_epochs).withColumn(
        "demand", _cumulative_integral(col("rate"))
    )
    total_rates = list(
        sources.agg(
            *(_exact_sum(col("rate")[knot]) for knot in range(min(knot_counts)))
        ).first()
    )

    def get_midpoint(epoch: Column) -> Column:
        return epoch * col("source_size") + col("ahead") + col("size") / 2

    midpoints = transform(lit(np.arange(max_epochs)), get_midpoint)
    selected_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint <= col("target")) & (col("size") > 0)
    )
    docs_with_offsets = running_size.added("ahead", ties=["size", "tie"])
    scheduled = (
        lookup_join(docs_with_offsets, sources, ["source"])
        .withColumn(
            "positions",
            transform(
                selected_midpoints, lambda midpoint: _position(midpoint, total_rates)
            ),
        )
        .withColumn("taken", col("size") * F.size("positions"))
    )
    return unpack_row_struct(
        scheduled, "size", "source_size", "target", "taken", "positions"
    )


def training_order(scheduled: DataFrame) -> DataFrame:
    """Return one row per scheduled occurrence of a document, with its ``epoch``, range-sorted by ``position``."""
    exploded = scheduled.drop("epoch", "position").select(
        "*", posexplode("positions").alias("epoch", "position")
    )
    return exploded.drop("positions").orderBy("position", "doc_id")
