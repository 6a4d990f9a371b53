"""Forecast daily orders per sales channel using a weekly trend and day-of-week seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
    zeroifnull,
)

from furrowlake.functions.times import utc_date
from furrowlake.session import checkpoint_dataframe
from furrowlake.silver.orders import (
    PLACEMENTS_SQL,
    read_exported_changes,
    get_order_placements,
)

FIRST_FORECAST_DAY = date(2026, 4, 6)
HORIZON_DAYS = 14
HALF_LIFE_WEEKS = 4.0

# Ridge penalty that shrinks the slope for short histories and has little effect on long ones.
_SLOPE_REGULARIZATION = 5.0


def _fit_channels(history: DataFrame, first_day: date, half_life: float) -> DataFrame:
    """Fit a weighted least-squares trend to each channel's weekly totals and compute each weekday's share of orders.

    Weeks are indexed relative to ``first_day``, so the most recent is -1. Weights decay with a half-life of
    ``half_life`` weeks. A week without orders counts as zero.
    """
    week = floor(datediff("sales_day", lit(first_day)) / 7)
    orders = col("orders")

    def weighted_power(week: Column, power: int) -> Column:
        return F.pow(2, week / half_life) * F.pow(week, power)

    def sum_weighted_powers(power: int) -> Column:
        weeks = sequence(F.min(week), lit(-1))
        return aggregate(weeks, lit(0.0), lambda acc, x: acc + weighted_power(x, power))

    total_weight = sum_weighted_powers(0)
    weighted_orders = F.sum(weighted_power(week, 0) * orders)
    mean_week = sum_weighted_powers(1) / total_weight
    sum_of_squares = sum_weighted_powers(2) - total_weight * mean_week**2
    weekday_shares = (
        (F.sum(when(F.weekday("sales_day") == weekday, orders).otherwise(0)) + 1)
        / (F.sum(orders) + 7)
        for weekday in range(7)
    )
    return history.groupBy("sales_channel").agg(
        mean_week.alias("middle_week"),
        (weighted_orders / total_weight).alias("level"),
        (
            (F.sum(weighted_power(week, 1) * orders) - mean_week * weighted_orders)
            / (sum_of_squares + _SLOPE_REGULARIZATION)
        ).alias("slope"),
        array(*weekday_shares).alias("weekday_shares"),
    )


def forecast_orders(
    orders: DataFrame,
    first_day: date,
    horizon: int = HORIZON_DAYS,
    half_life: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Forecast daily orders per channel from ``first_day`` using only earlier orders, and include the actuals."""
    orders_by_day = orders.dropna(subset=["sales_channel"]).groupBy(
        "sales_channel", utc_date("placed_at").alias("sales_day")
    )
    daily_counts = checkpoint_dataframe(orders_by_day.agg(count("*").alias("orders")))
    days_ahead = col("days_ahead")
    weekly_forecast = col("level") + col("slope") * (
        floor(days_ahead / 7) - col("middle_week")
    )
    daily_forecast = (
        greatest(weekly_forecast, lit(0.0))
        * col("weekday_shares")[F.weekday("sales_day")]
    )
    return (
        _fit_channels(
            daily_counts.filter(col("sales_day") < first_day), first_day, half_life
        )
        .withColumn("days_ahead", explode(sequence(lit(0), lit(horizon - 1))))
        .withColumn("sales_day", date_add(lit(first_day), days_ahead))
        .join(daily_counts, ["sales_channel", "sales_day"], "left")
        .withColumns(
            {"actual_orders": zeroifnull("orders"), "forecast_orders": daily_forecast}
        )
        .select("sales_channel", "sales_day", "actual_orders", "forecast_orders")
    )


def daily_sales_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast two weeks of orders per channel from the exported change log."""
    return forecast_orders(
        get_order_placements(read_exported_changes(spark, data_dir)), first_day
    )


ACTUAL_ORDERS_SQL = f"""
SELECT sales_channel, placed_at::DATE AS sales_day, count(*) AS actual_orders FROM ({PLACEMENTS_SQL})
WHERE sales_channel IS NOT NULL AND sales_day BETWEEN '2026-04-06' AND '2026-04-19' GROUP BY ALL
"""
