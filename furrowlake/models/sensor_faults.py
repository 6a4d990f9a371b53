"""Detect stuck or drifting probes whose readings all pass range validation.

Baselines are estimated across the fleet, using medians for robustness to faulty probes. They cover each measure's
intraday variability, its sensitivity to the forecast temperature, and its residual variation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    isnull,
    lit,
    percentile_approx,
    regr_slope,
    sqrt,
    stddev,
    struct,
    unix_micros,
    var_pop,
    when,
    zeroifnull,
)

from furrowlake.analytics.telemetry import MEASURES
from furrowlake.functions.times import (
    DAY,
    HOUR,
    floor_instant,
    to_micros,
    shift_instant,
    utc_date,
)
from furrowlake.operators.joins import lookup_join
from furrowlake.session import checkpoint_dataframe
from furrowlake.silver.sensors import read_exported_readings
from furrowlake.silver.weather import read_exported_forecasts, get_latest_forecasts

# Soil acidity is independent of the weather. Trends in the other measures can only be assessed against a forecast.
WEATHER_DRIVEN_MEASURES = ("temperature", "humidity")

FORECAST_STEP_HOURS = 6
FLAT_SPREAD_RATIO = 0.05
STUCK_AFTER_FLAT_HOURS = 12
DRIFT_SCORE_LIMIT = 6

_SIGNAL_KEYS = ["sensor_id", "measure"]
# Converts a median absolute deviation (MAD) to a standard deviation, assuming normally distributed data.
_MAD_TO_STDDEV = 1.4826
# Prevents an infinite score for a noise-free signal.
_NOISE_FLOOR = 1e-6
# Each signal's noise estimate is shrunk towards the fleet median, weighted as this many extra hours of data.
_PRIOR_WEIGHT_HOURS = 24


def build_hourly_signals(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the mean ``value`` per probe, measure and hour, with the ``forecast`` temperature if within one step.

    Hours between two forecasts are linearly interpolated.
    """

    def round_to_hour(timestamp: str | Column) -> Column:
        return floor_instant(shift_instant(timestamp, HOUR / 2), HOUR).alias("hour")

    hourly_readings = readings.groupBy(
        "sensor_id", "field_id", round_to_hour("event_ts")
    ).agg(*(avg(name).alias(name) for name in MEASURES))
    offset_hours = col("away")
    candidate = struct(F.abs(offset_hours).alias("gap"), "temperature")
    preceding = F.min(when(offset_hours >= 0, candidate))
    following = F.min(when(offset_hours < 0, candidate))
    interpolated = preceding.temperature + (
        following.temperature - preceding.temperature
    ) * preceding.gap / (preceding.gap + following.gap)
    hourly_forecasts = (
        get_latest_forecasts(forecasts)
        .dropna(subset=["temperature"])
        .withColumn(
            "away",
            explode(lit(list(range(1 - FORECAST_STEP_HOURS, FORECAST_STEP_HOURS)))),
        )
        .groupBy(
            "field_id", round_to_hour(shift_instant("forecast_ts", HOUR, offset_hours))
        )
        .agg(
            coalesce(interpolated, preceding.temperature, following.temperature).alias(
                "forecast"
            )
        )
    )
    # Force a sort-merge join: Spark estimates size from the compressed files and would broadcast a table 100x larger.
    joined = checkpoint_dataframe(
        lookup_join(
            hourly_readings, hourly_forecasts.hint("merge"), ["field_id", "hour"]
        )
    )
    return joined.unpivot(
        ["sensor_id", "hour", "forecast"], list(MEASURES), "measure", "value"
    )


def detect_flat_days(signals: DataFrame) -> DataFrame:
    """Count each signal's hours on days when its standard deviation was far below the fleet median."""
    daily_stats = signals.groupBy(*_SIGNAL_KEYS, utc_date("hour").alias("day")).agg(
        count("*").alias("hours"), stddev("value").alias("spread")
    )
    fleet_spread = daily_stats.groupBy("measure").agg(
        percentile_approx("spread", 0.5).alias("usual_spread")
    )
    return (
        lookup_join(daily_stats, fleet_spread, ["measure"])
        .filter(col("spread") < FLAT_SPREAD_RATIO * col("usual_spread"))
        .groupBy(*_SIGNAL_KEYS)
        .agg(F.sum("hours").alias("flat_hours"), F.min("day").alias("first_flat_day"))
    )


def _compute_moments(signals: DataFrame) -> DataFrame:
    """Compute each signal's regression statistics on weather and time, skipping hours missing a required forecast."""
    weather = when(
        col("measure").isin(*WEATHER_DRIVEN_MEASURES), col("forecast")
    ).otherwise(0.0)
    value, day = (
        when(weather.isNotNull(), expr)
        for expr in (col("value"), unix_micros("hour") / to_micros(DAY))
    )
    return signals.groupBy(*_SIGNAL_KEYS).agg(
        count("*").alias("hours"),
        count(day).alias("points"),
        regr_slope(value, weather).alias("response"),
        regr_slope(value, day).alias("trend"),
        regr_slope(weather, day).alias("weather_trend"),
        covar_pop(value, weather).alias("covariance"),
        var_pop(value).alias("value_variance"),
        var_pop(weather).alias("weather_variance"),
        var_pop(day).alias("day_variance"),
    )


def compute_residual_trends(signals: DataFrame) -> DataFrame:
    """Compute each signal's weather-adjusted trend and its drift score in fleet standard deviations."""
    moments = checkpoint_dataframe(_compute_moments(signals))
    fleet_responses = moments.groupBy("measure").agg(
        zeroifnull(percentile_approx("response", 0.5)).alias("usual")
    )
    response = col("usual")
    day_variance = col("day_variance")
    drift = col("trend") - response * col("weather_trend")
    explained_variance = 2 * response * col("covariance") - response**2 * col(
        "weather_variance"
    )
    noise = greatest(
        col("value_variance") - explained_variance - drift**2 * day_variance,
        lit(_NOISE_FLOOR),
    )
    # Short series or a few spikes can produce spurious trends, so divide each trend by its standard error.
    fitted = lookup_join(moments, fleet_responses, ["measure"]).withColumns(
        {"drift_per_day": drift, "noise": noise}
    )
    median_noise = percentile_approx("noise", 0.5).alias("usual_noise")
    fleet_noise = (
        fitted.dropna(subset=["drift_per_day"]).groupBy("measure").agg(median_noise)
    )
    num_points = col("points")
    pooled_noise = (
        num_points * col("noise") + _PRIOR_WEIGHT_HOURS * col("usual_noise")
    ) / (num_points + _PRIOR_WEIGHT_HOURS)
    t_statistic = col("drift_per_day") * sqrt(num_points * day_variance / pooled_noise)
    drifts = lookup_join(fitted, fleet_noise, ["measure"]).withColumn(
        "clarity", t_statistic
    )
    robust_stddev = greatest(
        percentile_approx(F.abs("clarity"), 0.5) * _MAD_TO_STDDEV, lit(1.0)
    )
    scored = lookup_join(
        drifts,
        drifts.groupBy("measure").agg(robust_stddev.alias("spread")),
        ["measure"],
    )
    return scored.select(
        *_SIGNAL_KEYS,
        "hours",
        "drift_per_day",
        (col("clarity") / col("spread")).alias("drift_score")
    )


def classify_probe_health(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return fault metrics and a ``verdict`` per probe and measure: ``stuck``, ``drifting`` or ``normal``.

    The verdict is ``undetermined`` if drift cannot be tested because fewer than two hours have weather data.
    """
    signals = build_hourly_signals(readings, forecasts)
    verdict = (
        when(col("flat_hours") >= STUCK_AFTER_FLAT_HOURS, "stuck")
        .when(isnull("drift_score"), "undetermined")
        .when(F.abs("drift_score") > DRIFT_SCORE_LIMIT, "drifting")
        .otherwise("normal")
    )
    metrics = lookup_join(
        compute_residual_trends(signals),
        detect_flat_days(signals).hint("merge"),
        _SIGNAL_KEYS,
    ).fillna(0, ["flat_hours"])
    return metrics.withColumn("verdict", verdict)


def sensor_fault_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stuck and drifting probes that pass the fixed range checks."""
    return classify_probe_health(
        read_exported_readings(spark, data_dir),
        read_exported_forecasts(spark, data_dir),
    )
