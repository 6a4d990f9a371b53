"""``field_conditions``: daily sensor metrics joined with weather forecasts, for agronomists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from furrowlake.functions.times import utc_date
from furrowlake.silver.sensors import VALID_READINGS_SQL, read_exported_readings
from furrowlake.silver.weather import (
    TYPED_FORECASTS_SQL,
    read_exported_forecasts,
    get_latest_forecasts,
)
from furrowlake.storage.lakehouse import Lakehouse


def compute_conditions_by_day(
    readings_df: DataFrame, forecasts_df: DataFrame
) -> DataFrame:
    """Return one row per field and UTC date with a reading or a forecast, excluding superseded forecasts."""
    daily_readings_df = readings_df.groupBy(
        "field_id", utc_date("event_ts").alias("field_day")
    ).agg(
        count("*").alias("readings"),
        avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        avg("humidity").alias("avg_humidity"),
        avg("ph").alias("avg_ph"),
    )
    return join_daily_forecasts(daily_readings_df, forecasts_df)


def join_daily_forecasts(
    daily_readings_df: DataFrame, forecasts_df: DataFrame
) -> DataFrame:
    """Aggregate the latest forecasts by field and day, then full outer join them with the daily sensor metrics."""
    daily_forecasts_df = (
        get_latest_forecasts(forecasts_df)
        .groupBy("field_id", utc_date("forecast_ts").alias("field_day"))
        .agg(
            count("*").alias("forecasts"),
            avg("temperature").alias("forecast_temperature"),
            F.sum("rain_mm").alias("rain_mm"),
        )
    )
    return daily_readings_df.join(
        daily_forecasts_df, ["field_id", "field_day"], "full"
    ).fillna(0, ["readings", "forecasts"])


def field_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store measured conditions beside forecast weather, per field and day, as a gold table."""
    conditions_df = compute_conditions_by_day(
        read_exported_readings(spark, data_dir),
        read_exported_forecasts(spark, data_dir),
    )
    return Lakehouse.scratch(spark).refresh_view("field_conditions", conditions_df)


CONDITIONS_BY_DAY_SQL = f"""
WITH kept AS (
    SELECT field_id, forecast_ts::DATE AS field_day, issued_at, temperature AS expected, rain_mm
    FROM ({TYPED_FORECASTS_SQL}) WHERE field_id IS NOT NULL AND forecast_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY field_id, forecast_ts
                               ORDER BY issued_at DESC, temperature DESC NULLS LAST, rain_mm DESC NULLS LAST) = 1
)
SELECT field_id, field_day, count(temperature) AS readings, avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(humidity) AS avg_humidity,
       avg(ph) AS avg_ph, count(issued_at) AS forecasts, avg(expected) AS forecast_temperature, sum(rain_mm) AS rain_mm
FROM (SELECT field_id, event_ts::DATE AS field_day, temperature, humidity, ph FROM ({VALID_READINGS_SQL})
      UNION ALL BY NAME SELECT * FROM kept)
GROUP BY field_id, field_day
"""
