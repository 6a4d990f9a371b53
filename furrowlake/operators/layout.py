"""File layout helpers and predicates that enable data skipping with Parquet statistics."""

import math
import operator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType

from furrowlake.functions.columns import count_at_most
from furrowlake.functions.times import utc_date, utc_midnight

# Maximum number of date ranges per predicate. Above this, the closest ranges are merged, so more data is scanned.
_MAX_RANGES = 32


def _day(df: DataFrame, time_col: str) -> Column:
    return (
        col(time_col)
        if df.schema[time_col].dataType == DateType()
        else utc_date(time_col)
    )


def repartition_by_day(df: DataFrame, time_col: str) -> DataFrame:
    """Repartition by the UTC day of a date or timestamp column. Large days are split across several tasks."""
    return (
        df.withColumn("_day", _day(df, time_col))
        .hint("rebalance", "_day")
        .drop("_day")
        .sortWithinPartitions(time_col)
    )


def build_day_filter(df: DataFrame, time_col: str) -> Column:
    """Build a predicate on ``time_col`` that fully covers every UTC day present in ``df``.

    Collects the distinct days to the driver. Their number is bounded by the date range, regardless of row count.
    """

    def start_of_day(day: int) -> Column:
        date = date_from_unix_date(lit(day))
        return (
            date if df.schema[time_col].dataType == DateType() else utc_midnight(date)
        )

    days = sorted(
        day
        for (day,) in df.select(unix_date(_day(df, time_col)))
        .dropna()
        .distinct()
        .collect()
    )
    gaps = sorted(
        (gap for gap in pairwise(days) if gap[1] - gap[0] > 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            *days[:1],
            *(day for gap in gaps[: _MAX_RANGES - 1] for day in gap),
            *days[-1:],
        ]
    )
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    filters = (
        (col(time_col) >= start_of_day(first))
        & (col(time_col) < start_of_day(last + 1))
        for first, last in ranges
    )
    return reduce(operator.or_, filters, lit(False))


def cluster_by_time_and_key(
    df: DataFrame, time_col: str, key_col: str, num_files: int
) -> DataFrame:
    """Cluster into ``num_files`` partitions so a timestamp or key lookup reads about ``sqrt(num_files)`` of them.

    Rows are split into time buckets of similar row counts, then range-partitioned by key. Alternate buckets reverse
    the key order, so a partition that spans two buckets still covers a narrow key range.
    """
    buckets = max(round(math.sqrt(num_files)), 2)
    (bounds,) = df.agg(
        percentile_approx(
            unix_micros(time_col), [i / buckets for i in range(1, buckets)]
        )
    ).first()
    bucket_id = count_at_most(
        lit(bounds or []).cast("array<long>"), buckets - 1, unix_micros(time_col)
    )
    is_even = col("_slab") % 2 == 0
    key_asc = when(is_even, col(key_col)).asc()
    key_desc = when(~is_even, col(key_col)).desc()
    return (
        df.withColumns({"_slab": bucket_id, "_origin": spark_partition_id()})
        .repartitionByRange(num_files, "_slab", key_asc, key_desc, time_col, "_origin")
        .drop("_slab", "_origin")
        .sortWithinPartitions(key_col, time_col)
    )
