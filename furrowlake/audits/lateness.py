"""Metrics on late-arriving data, which determines how much of a history table each delivery rewrites."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, lit, when, zeroifnull

from furrowlake.functions.casts import conform_to_schema
from furrowlake.functions.times import instant_sql, utc_date
from furrowlake.sources import exports

# The event-time column of each export.
TIME_COLUMNS = {
    exports.APP_EVENTS: "event_ts",
    exports.ORDER_CHANGES: "op_ts",
    exports.SENSOR_READINGS: "event_ts",
    exports.INVENTORY_SNAPSHOTS: "snapshot_ts",
    exports.PRODUCT_EXPORTS: "exported_at",
    exports.WEATHER_FORECASTS: "issued_at",
}
DELIVERY_DAYS = 14


def compute_lateness_by_delivery(
    datasets: Mapping[str, DataFrame], delivery_days: int = DELIVERY_DAYS
) -> DataFrame:
    """Return the late row count, maximum lag and number of distinct ``time`` dates per dataset and ``drop_no``.

    Lag is measured from the delivery's median date, because a single bad timestamp could shift the maximum. A row is
    late if its lag exceeds ``delivery_days``, the expected span of a delivery.
    """
    labelled_dfs = (
        df.select(lit(name).alias("dataset"), "drop_no", "time")
        for name, df in datasets.items()
    )
    daily_counts = (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("dataset", "drop_no", utc_date("time").alias("day"))
        .count()
    )
    # Each delivery now has one row per calendar day, so window partitions stay small.
    window = Window.partitionBy("dataset", "drop_no")
    dated_count = when(isnotnull("day"), col("count"))
    lag_days = datediff("median_day", "day")
    reached_median = 2 * F.sum(dated_count).over(window.orderBy("day")) >= F.sum(
        dated_count
    ).over(window)
    return (
        daily_counts.withColumn("upper_day", when(reached_median, col("day")))
        .withColumn("median_day", F.min("upper_day").over(window))
        .groupBy("dataset", "drop_no", "median_day")
        .agg(
            F.sum("count").alias("row_count"),
            (F.sum("count") - zeroifnull(F.sum(dated_count))).alias("undated_rows"),
            F.sum(when(lag_days > delivery_days, col("count")).otherwise(0)).alias(
                "late_rows"
            ),
            F.max(lag_days).alias("max_lag_days"),
            count("day").alias("days_touched"),
        )
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's late rows and the affected days that a refresh has to read."""
    event_times = {
        export.name: conform_to_schema(
            export.read(spark, data_dir), f"drop_no int, {time_col} timestamp"
        ).toDF("drop_no", "time")
        for export, time_col in TIME_COLUMNS.items()
    }
    return compute_lateness_by_delivery(event_times)


LATENESS_BY_DELIVERY_SQL = f"""
WITH times(dataset, drop_no, moment) AS (
    SELECT 'app_events', drop_no, {instant_sql("event_ts")} FROM app_events
    UNION ALL SELECT 'order_changes', drop_no, op_ts FROM order_changes
    UNION ALL SELECT 'sensor_readings', drop_no, event_ts FROM sensor_readings
    UNION ALL SELECT 'inventory_snapshots', drop_no, {instant_sql("snapshot_ts")} FROM inventory_snapshots
    UNION ALL SELECT 'product_exports', drop_no, exported_at FROM product_exports
    UNION ALL SELECT 'weather_forecasts', drop_no, issued_at FROM weather_forecasts
), medians AS (
    SELECT dataset, drop_no, quantile_disc(moment::DATE, 0.5) AS median_day FROM times GROUP BY ALL
)
SELECT dataset, drop_no, median_day, count(*) AS row_count, count(*) - count(moment) AS undated_rows,
       count(*) FILTER (median_day - moment::DATE > 14) AS late_rows,
       max(median_day - moment::DATE)::INTEGER AS max_lag_days, count(DISTINCT moment::DATE) AS days_touched
FROM times JOIN medians USING (dataset, drop_no) GROUP BY dataset, drop_no, median_day
"""
