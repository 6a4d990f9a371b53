"""Time series analytics for sensor readings: as-of forecast joins, hourly resampling and spike detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from furrowlake.functions.times import (
    DAY,
    HOUR,
    floor_instant,
    to_micros,
    shift_instant,
)
from furrowlake.operators.joins import as_of_join
from furrowlake.operators.ordered import SkewAwareWindow, lead_value, sum_before
from furrowlake.silver.sensors import VALID_READINGS_SQL, read_exported_readings
from furrowlake.silver.weather import TYPED_FORECASTS_SQL, read_exported_forecasts

MEASURES = ("temperature", "humidity", "ph")
FORECAST_STEP = timedelta(hours=6)
MAX_INTERPOLATION_HOURS = 6
MIN_BASELINE_POINTS = 12
MIN_BASELINE_SD = 0.5
SPIKE_Z_SCORE = 4


def temperature_as_decimal() -> Column:
    """Cast a valid temperature to decimal so that sums and sums of squares do not accumulate rounding error."""
    return col("temperature").cast("decimal(14,12)")


def with_forecast_as_of(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join each reading to the latest forecast already issued for its forecast interval, or nulls if there is none.

    A forecast takes effect at the later of ``issued_at`` and ``forecast_ts``. The one with the latest ``forecast_ts``
    also expires last, so only that one needs to be checked against ``FORECAST_STEP``.
    """
    valid_forecasts = forecasts.dropna(subset=["forecast_ts", "temperature"])
    return as_of_join(
        readings,
        valid_forecasts.withColumnRenamed("temperature", "forecast_temperature"),
        ["field_id"],
        at="event_ts",
        known_from=greatest("forecast_ts", "issued_at"),
        values=["forecast_ts", "issued_at", "forecast_temperature"],
        still_holds=col("event_ts") < shift_instant("forecast_ts", FORECAST_STEP),
    )


def resample_hourly(
    readings: DataFrame, max_gap_hours: int = MAX_INTERPOLATION_HOURS
) -> DataFrame:
    """Compute hourly means per sensor. Gaps of up to ``max_gap_hours`` are interpolated, with ``readings`` set to 0."""
    hourly_means = readings.groupBy(
        "sensor_id", floor_instant("event_ts", HOUR).alias("hour_start")
    ).agg(F.count("*").alias("readings"), *(avg(name).alias(name) for name in MEASURES))
    window = SkewAwareWindow(hourly_means, ["sensor_id"], ["hour_start"])
    hours_to_next = (
        (unix_micros("next.hour_start") - unix_micros("hour_start")) / to_micros(HOUR)
    ).cast("int")
    hours_to_fill = when(
        hours_to_next - 1 <= max_gap_hours, hours_to_next - 1
    ).otherwise(0)
    step = col("step")

    def interpolate(name: str) -> Column:
        delta = (col("next")[name] - col(name)) * step / hours_to_next
        return when(step > 0, col(name) + delta).otherwise(col(name)).alias(name)

    return (
        window.scan(hourly_means, next=lead_value(struct("hour_start", *MEASURES)))
        .withColumn("step", explode(sequence(lit(0), hours_to_fill)))
        .select(
            "sensor_id",
            shift_instant("hour_start", HOUR, step).alias("hour_start"),
            when(step > 0, 0).otherwise(col("readings")).alias("readings"),
            *map(interpolate, MEASURES),
        )
    )


def _with_baseline_sums(points: DataFrame) -> DataFrame:
    """Add the count, sum and sum of squares of the sensor's temperatures over the 24 hours before each point.

    Each point is added to the running sums at its timestamp and subtracted a day later. A sliding window frame would
    re-aggregate the whole day for every point, which is quadratic for a high-frequency sensor.
    """
    entry_event = struct(col("event_ts").alias("moment"), lit(False).alias("leaves"))
    exit_event = struct(
        shift_instant("event_ts", DAY).alias("moment"), lit(True).alias("leaves")
    )
    window_events = points.select(
        "sensor_id", "temperature", inline(array(entry_event, exit_event))
    )
    temperature = temperature_as_decimal()
    running_sums = {
        name: sum_before(when(col("leaves"), -term).otherwise(term))
        for name, term in {
            "baseline_points": lit(1),
            "total": temperature,
            "squares": temperature * temperature,
        }.items()
    }
    return (
        SkewAwareWindow(
            points.withColumn("step", entry_event).select("sensor_id", "step.*"),
            ["sensor_id"],
            ["moment", "leaves"],
        )
        .scan(window_events, **running_sums)
        .filter("NOT leaves")
        .select(
            "sensor_id", col("moment").alias("event_ts"), "temperature", *running_sums
        )
    )


def detect_temperature_spikes(readings: DataFrame) -> DataFrame:
    """Return temperature outliers by z-score against the sensor's previous 24 hours, including any earlier spikes."""
    points = readings.groupBy("sensor_id", "event_ts").agg(
        F.max("temperature").alias("temperature")
    )
    count = col("baseline_points")
    total = col("total").cast("double")
    sum_sq = col("squares").cast("double")
    variance = try_divide(sum_sq - try_divide(total * total, count), count - 1)
    return (
        _with_baseline_sums(points)
        .filter(count >= MIN_BASELINE_POINTS)
        .withColumn("baseline_mean", try_divide(total, count))
        .withColumn("baseline_sd", sqrt(greatest(variance, lit(MIN_BASELINE_SD**2))))
        .withColumn(
            "z_score", (col("temperature") - col("baseline_mean")) / col("baseline_sd")
        )
        .filter(F.abs("z_score") > SPIKE_Z_SCORE)
        .drop("total", "squares")
    )


def readings_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid exported reading to the forecast for its field as of its event time."""
    readings = read_exported_readings(spark, data_dir).select(
        "reading_id", "field_id", "event_ts", "temperature"
    )
    return with_forecast_as_of(readings, read_exported_forecasts(spark, data_dir))


def sensor_hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the valid exported readings to hourly intervals, interpolating short gaps."""
    return resample_hourly(read_exported_readings(spark, data_dir))


def sensor_spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exported temperatures that pass the range rules but are outliers against their sensor's 24-hour baseline."""
    return detect_temperature_spikes(read_exported_readings(spark, data_dir))


FORECASTS_AS_OF_SQL = f"""
SELECT reading_id, readings.field_id, event_ts, readings.temperature, forecast_ts, issued_at,
       forecasts.temperature AS forecast_temperature
FROM (SELECT *, row_number() OVER () AS reading FROM ({VALID_READINGS_SQL})) readings
LEFT JOIN (FROM ({TYPED_FORECASTS_SQL}) WHERE temperature IS NOT NULL) forecasts
    ON readings.field_id = forecasts.field_id AND issued_at <= event_ts
   AND forecast_ts <= event_ts AND event_ts < forecast_ts + INTERVAL 6 HOUR
QUALIFY row_number() OVER (PARTITION BY reading
                           ORDER BY forecast_ts DESC, issued_at DESC, forecasts.temperature DESC) = 1
"""
HOURLY_SERIES_SQL = f"""
WITH hours AS (
    SELECT sensor_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS readings,
           avg(temperature) AS temperature, avg(humidity) AS humidity, avg(ph) AS ph
    FROM ({VALID_READINGS_SQL}) GROUP BY ALL
), outages AS (
    SELECT a, b, date_diff('hour', a.hour_start, b.hour_start) AS distance
    FROM hours a ASOF JOIN hours b ON a.sensor_id = b.sensor_id AND a.hour_start < b.hour_start
)
SELECT * FROM hours
UNION ALL
SELECT a.sensor_id, a.hour_start + to_hours(step), 0, a.temperature + (b.temperature - a.temperature) * step / distance,
       a.humidity + (b.humidity - a.humidity) * step / distance, a.ph + (b.ph - a.ph) * step / distance
FROM (SELECT *, unnest(range(1, distance)) AS step FROM outages WHERE distance <= 7)
"""
TEMPERATURE_SPIKES_SQL = f"""
WITH baselines AS (
    SELECT *, count(*) OVER last_day AS baseline_points, avg(temperature) OVER last_day AS baseline_mean,
           greatest(stddev_samp(temperature) OVER last_day, 0.5) AS baseline_sd
    FROM (SELECT sensor_id, event_ts, max(temperature) AS temperature FROM ({VALID_READINGS_SQL}) GROUP BY ALL)
    WINDOW last_day AS (PARTITION BY sensor_id ORDER BY epoch_us(event_ts)
                        RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
)
SELECT *, (temperature - baseline_mean) / baseline_sd AS z_score
FROM baselines WHERE baseline_points >= 12 AND abs(z_score) > 4
"""
