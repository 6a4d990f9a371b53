"""Sketch-based estimates of active customers and order value quantiles, at a fraction of the cost of exact results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from furrowlake.functions.times import utc_date
from furrowlake.silver.events import read_exported_events
from furrowlake.silver.orders import ORDER_LOG, read_exported_changes
from furrowlake.storage.lakehouse import Lakehouse

# A quantile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# A HyperLogLog sketch of this size takes at most 16 kB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Aggregate events into one bounded-size row per UTC day, with the event count and an HLL sketch of customers."""
    return events.groupBy(utc_date("event_ts").alias("activity_day")).agg(
        count("*").alias("event_count"),
        # Hash the ids first, because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64("customer_id"), _HLL_LG_CONFIG_K).alias("customers"),
    )


def active_customers(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct customers over trailing windows ending on each day, using only the daily sketches."""
    age = col("age")
    estimates = (
        hll_sketch_estimate(hll_union_agg(when(age < days, col("customers")))).alias(
            f"active_{days}d"
        )
        for days in window_days
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("activity_day", age).alias("activity_day"))
        .agg(F.max(when(age == 0, col("event_count"))).alias("event_count"), *estimates)
        .dropna(subset=["event_count"])
    )


def estimate_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of order totals per sales channel and overall (flagged by ``all_channels``)."""
    cents = (col("order_total_eur") * 100).cast("bigint")
    quantiles = percentile_approx(
        cents, [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        orders.rollup("sales_channel")
        .agg(
            (grouping("sales_channel") == 1).alias("all_channels"),
            count("*").alias("order_count"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("*", explode("quantiles").alias("pct", "cents"))
        .withColumn(
            "total_eur",
            (col("cents").cast("decimal(12,0)") / 100).cast("decimal(12,2)"),
        )
        .select("all_channels", "sales_channel", "pct", "order_count", "total_eur")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches of the exported events and estimate 1-, 7- and 28-day active customers."""
    daily_sketches = build_daily_sketches(read_exported_events(spark, data_dir))
    return active_customers(
        Lakehouse.scratch(spark).refresh_view("daily_activity", daily_sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order values for the current exported orders."""
    return estimate_order_value_quantiles(
        ORDER_LOG.current(read_exported_changes(spark, data_dir))
    )
