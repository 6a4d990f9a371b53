"""Curate weather forecasts. They are fetched daily per field, so each forecast time can have multiple records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from furrowlake.bronze.backfill import backfill
from furrowlake.functions.casts import conform_to_schema, finite_or_null
from furrowlake.functions.times import instant_sql
from furrowlake.sources.exports import WEATHER_FORECASTS
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow, append_flow

FORECAST_SCHEMA = "field_id string, forecast_ts timestamp, issued_at timestamp, temperature double, rain_mm double"


def cast_forecasts(raw_df: DataFrame) -> DataFrame:
    """Cast raw forecasts to ``FORECAST_SCHEMA``. Unparseable timestamps and non-finite values become null."""
    return conform_to_schema(raw_df, FORECAST_SCHEMA).withColumns(
        {name: finite_or_null(name) for name in ("temperature", "rain_mm")}
    )


def read_exported_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed forecasts directly from the export. The rows match ``weather_curated``."""
    return cast_forecasts(WEATHER_FORECASTS.read(spark, data_dir))


def get_latest_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return the last issued forecast per field and forecast time, breaking ties by highest temperature, then rain."""
    return (
        forecasts_df.dropna(subset=["field_id", "forecast_ts"])
        .groupBy("field_id", "forecast_ts")
        .agg(F.max(struct("issued_at", "temperature", "rain_mm")).alias("last"))
        .select("field_id", "forecast_ts", "last.*")
    )


def read_forecast_stream(lake: Lakehouse) -> DataFrame:
    """Return a stream of typed forecasts from the bronze table."""
    return cast_forecasts(lake.bronze.table("weather_raw").stream())


def curated_forecasts_flow(lake: Lakehouse) -> Flow:
    """Build the flow that appends new typed forecasts to ``weather_curated``, clustered by field and forecast time."""
    table = lake.silver.table(
        "weather_curated", TableKind.STREAMING, cluster_by=("field_id", "forecast_ts")
    )
    return append_flow(read_forecast_stream(lake), table, lake.meta)


def weather_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream forecasts into a typed table clustered by field and forecast time. No rows are dropped."""
    lake = backfill(spark, data_dir, [WEATHER_FORECASTS], curated_forecasts_flow)
    return lake.silver.table("weather_curated").read()


TYPED_FORECASTS_SQL = f"""
SELECT field_id, {instant_sql("forecast_ts")} AS forecast_ts, issued_at,
       CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
       CASE WHEN isfinite(rain_mm) THEN rain_mm END AS rain_mm
FROM weather_forecasts
"""
