"""Lag, lead and running aggregates that stay parallel under data skew.

A standard window sends all rows of a key to one task. Here, hot keys are split into slices by sort order. The window
runs within each slice, and values from other slices come from a table with one summary row per slice.
Sampling only determines the slice boundaries, so results are exact. Without hot keys, the plan is a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from furrowlake.functions.columns import column, count_at_most
from furrowlake.session import cached

HOT_KEY_ROWS_SETTING = "spark.furrowlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
SLICE = "_slice"

# Above this count, slices grow in size instead, which bounds the number of samples collected to the driver.
_MAX_SLICES = 32_768
_SAMPLES_PER_HOT_KEY = 64
_SAMPLES_PER_SLICE = 16

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class WindowFunction:
    """A window function over ``value`` that can be evaluated per slice and then merged.

    ``over`` evaluates it over a window. ``summarise`` aggregates a slice's values, given their sort order, into the
    single value other slices need. ``combine`` merges a row's within-slice result with the result from other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _coalesce_neighbor_value(inside: Column, outside: Column) -> Column:
    return coalesce(inside, outside)["value"]


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag_value(value: str | Column) -> WindowFunction:
    """Return the previous row's value, or null for the first row."""
    wrapped = struct(column(value).alias("value"))
    return WindowFunction(
        wrapped,
        lambda col, window: lag(col).over(window),
        max_by,
        _coalesce_neighbor_value,
    )


def lead_value(value: str | Column) -> WindowFunction:
    """Return the next row's value, or null for the last row."""
    wrapped = struct(column(value).alias("value"))
    return WindowFunction(
        wrapped,
        lambda col, window: lead(col).over(window),
        min_by,
        _coalesce_neighbor_value,
    )


def max_before(value: str | Column) -> WindowFunction:
    """Return the maximum value over preceding rows, or null if there is none."""
    return WindowFunction(
        column(value),
        lambda col, window: F.max(col).over(_earlier(window)),
        lambda col, _: F.max(col),
        greatest,
    )


def sum_before(value: str | Column) -> WindowFunction:
    """Return the sum of the values in preceding rows, or 0 if there are none."""
    return WindowFunction(
        column(value),
        lambda col, window: F.sum(col).over(_earlier(window)),
        lambda col, _: F.sum(col),
        lambda inside, outside: zeroifnull(inside) + zeroifnull(outside),
    )


class SkewAwareWindow:
    """A window partitioned by ``keys`` and sorted by ``order`` that splits hot keys into slices.

    Construction scans the key and order columns of ``df`` once. The window can then be reused for any DataFrame with
    the same key and order columns, such as a subset of ``df``. Keys may be null. The key and order columns together
    must uniquely identify a row, so aggregate duplicates first.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        key_hash = xxhash64(*keys)
        sort_key = struct(key_hash.alias("key"), struct(*order).alias("order"))
        bounds = self._find_cuts(df, sort_key)
        self._has_cuts = bool(bounds)
        self._is_hot = key_hash.isin(sorted({key for key, _ in bounds}))
        self._slice = lit(0)
        if bounds:
            # Re-sort the boundaries so slices follow the sort order even if the JSON round trip was lossy.
            bounds_json = lit(f"[{','.join(text for _, text in bounds)}]")
            bound_type = df.select(sort_key).schema[0].dataType
            sorted_bounds = sort_array(
                from_json(bounds_json, ArrayType(bound_type), _TIMESTAMP_FORMAT_OPTIONS)
            )
            self._slice = when(
                self._is_hot, count_at_most(sorted_bounds, len(bounds), sort_key)
            ).otherwise(0)

    def _find_cuts(self, df: DataFrame, sort_key: Column) -> list[tuple[int, str]]:
        """Sample evenly spaced slice boundaries for hot keys, as (key hash, JSON-encoded ``sort_key``) pairs."""
        hot_key_threshold = int(
            df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        # Sampling by a hash of the key and order columns lets Spark push the filter below the deduplicating aggregate.
        stride = max(1, hot_key_threshold // _SAMPLES_PER_HOT_KEY)
        sample_hash = F.col("draw")
        hashed_df = df.select(
            sort_key.alias("place"), xxhash64(*self.keys, *self.order).alias("draw")
        )
        with cached(
            hashed_df.filter(sample_hash % stride == 0).select(
                "place.key", "place", "draw"
            )
        ) as sample_df:
            hot_keys_df = (
                sample_df.groupBy("key")
                .count()
                .filter(F.col("count") * stride > hot_key_threshold)
            )
            (sample_count,) = hot_keys_df.agg(F.sum("count")).first()
            if not sample_count:
                return []
            stride *= 1 + sample_count // (_MAX_SLICES * _SAMPLES_PER_SLICE)
            subsample_df = (
                sample_df.filter(sample_hash % stride == 0)
                .join(hot_keys_df, "key", "left_semi")
                .distinct()
                .orderBy("place")
            )
            candidate_bounds = subsample_df.select(
                "key", to_json("place", _TIMESTAMP_FORMAT_OPTIONS)
            ).collect()
        step = max(1, min(_SAMPLES_PER_SLICE, hot_key_threshold))
        return candidate_bounds[step::step]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column, which increases with the sort order for hot keys and is constant for other keys."""
        return df.withColumn(SLICE, self._slice)

    def scan(self, df: DataFrame, **window_funcs: WindowFunction) -> DataFrame:
        """Add one column per window function, named after its keyword argument."""
        if not self._has_cuts:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {
                    name: func.combine(func.over(func.value, window), lit(None))
                    for name, func in window_funcs.items()
                }
            )
        # Use the same key for the window and the join so they share one shuffle.
        partition_key = struct(*self.keys, SLICE)
        sliced_df = self.sliced(df)
        summaries_df = (
            sliced_df.filter(self._is_hot)
            .groupBy(*self.keys, SLICE)
            .agg(
                *(
                    func.summarise(func.value, struct(*self.order)).alias(name)
                    for name, func in window_funcs.items()
                )
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        cross_slice = struct(
            *(
                func.over(column(name), summary_window).alias(name)
                for name, func in window_funcs.items()
            )
        )
        slice_window = Window.partitionBy("_part").orderBy(*self.order)
        return (
            sliced_df.withColumn("_part", partition_key)
            .withColumns(
                {
                    name: func.over(func.value, slice_window)
                    for name, func in window_funcs.items()
                }
            )
            .join(
                summaries_df.select(
                    partition_key.alias("_part"), cross_slice.alias("_outside")
                ),
                "_part",
                "left",
            )
            .withColumns(
                {
                    name: func.combine(column(name), F.col("_outside")[name])
                    for name, func in window_funcs.items()
                }
            )
            .drop("_part", "_outside", SLICE)
        )
