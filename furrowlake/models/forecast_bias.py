"""Per-field linear regression that corrects forecast temperature bias against probe readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    var_pop,
)

from furrowlake.analytics.telemetry import temperature_as_decimal
from furrowlake.functions.times import HOUR, shift_instant
from furrowlake.operators.joins import trailing_sums
from furrowlake.silver.sensors import VALID_READINGS_SQL, read_exported_readings
from furrowlake.silver.weather import (
    TYPED_FORECASTS_SQL,
    read_exported_forecasts,
    get_latest_forecasts,
)

MIN_PAIRS = 8


def join_forecasts_to_actuals(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Pair each latest forecast temperature ``x`` with the mean reading ``y`` in a centred one-hour window."""
    latest_forecasts = get_latest_forecasts(
        forecasts.dropna(subset=["temperature"])
    ).select(
        "field_id",
        shift_instant("forecast_ts", HOUR / 2).alias("hour_end"),
        col("temperature").alias("x"),
    )
    amounts = {"readings": lit(1), "total": temperature_as_decimal()}
    window_sums = trailing_sums(
        latest_forecasts,
        readings,
        ["field_id"],
        at="hour_end",
        point_time="event_ts",
        amounts=amounts,
        span=HOUR,
    )
    mean_temperature = try_divide(col("total").cast("double"), "readings")
    return window_sums.filter("readings > 0").select(
        "field_id", "x", mean_temperature.alias("y")
    )


def fit_bias_models(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Fit a least-squares line for each field with enough pairs, and report the RMSE before and after correction.

    The fit has a closed form, so one aggregation covers all fields without holding any field's rows in memory.
    """
    slope = regr_slope("y", "x")
    error = col("y") - col("x")
    rmse_before = sqrt(avg(error * error))
    rmse_after = sqrt(greatest(var_pop("y") - slope * covar_pop("y", "x"), lit(0.0)))
    return (
        join_forecasts_to_actuals(readings, forecasts)
        .groupBy("field_id")
        .agg(
            count("*").alias("pairs"),
            regr_intercept("y", "x").alias("intercept"),
            slope.alias("slope"),
            rmse_before.alias("rmse_before"),
            least(rmse_after, rmse_before).alias("rmse_after"),
            (F.min("x") < F.max("x")).alias("varies"),
        )
        .filter((col("pairs") >= MIN_PAIRS) & col("varies"))
        .drop("varies")
    )


def forecast_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per field that calibrates forecast temperatures to probe readings."""
    return fit_bias_models(
        read_exported_readings(spark, data_dir),
        read_exported_forecasts(spark, data_dir),
    )


BIAS_MODELS_SQL = f"""
WITH expected AS (
    SELECT field_id, forecast_ts, temperature AS x FROM ({TYPED_FORECASTS_SQL}) WHERE temperature IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY field_id, forecast_ts ORDER BY issued_at DESC, temperature DESC) = 1
), paired AS (
    SELECT field_id, forecast_ts, x, avg(temperature) AS y FROM expected JOIN ({VALID_READINGS_SQL}) USING (field_id)
    WHERE event_ts >= forecast_ts - INTERVAL 30 MINUTE AND event_ts < forecast_ts + INTERVAL 30 MINUTE GROUP BY ALL
), lines AS (
    SELECT field_id, count(*) AS pairs, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM paired GROUP BY field_id HAVING count(*) >= 8 AND count(DISTINCT x) > 1
)
SELECT lines.*, sqrt(avg((y - x) ** 2)) AS rmse_before, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse_after
FROM lines JOIN paired USING (field_id) GROUP BY ALL
"""
