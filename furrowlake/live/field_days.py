"""``field_conditions``, refreshed incrementally from new readings and forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from furrowlake.bronze.backfill import THREE_RUNS, RunFilters, backfill
from furrowlake.functions.times import utc_date
from furrowlake.gold.fields import join_daily_forecasts
from furrowlake.session import create_small_dataframe
from furrowlake.silver.sensors import curated_readings_flow
from furrowlake.silver.weather import curated_forecasts_flow
from furrowlake.sources.exports import SENSOR_READINGS, WEATHER_FORECASTS
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow
from furrowlake.streaming.keyed_tables import KeyedTable

_MEASURES = ("temperature", "humidity", "ph")


def union_readings_and_forecasts(
    readings: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Union readings and forecasts, adding the ``field_day`` each row describes. Only readings have an ``event_ts``."""
    measures = readings.select("field_id", "event_ts", "temperature", "humidity", "ph")
    dated_readings = measures.withColumn("field_day", utc_date("event_ts"))
    dated_forecasts = forecasts.withColumn("field_day", utc_date("forecast_ts"))
    return dated_readings.unionByName(dated_forecasts, allowMissingColumns=True).dropna(
        subset=["field_id", "field_day"]
    )


def _compute_daily_totals(both: DataFrame) -> DataFrame:
    """Deduplicate a batch's forecasts and aggregate its readings to sums, counts and min/max per field and day."""
    forecast = when(isnull("event_ts"), col("temperature")).alias("forecast")
    totals = both.groupBy(
        "field_id", "field_day", "forecast_ts", "issued_at", "rain_mm", forecast
    ).agg(
        F.max("event_ts").alias("event_ts"),
        F.count("event_ts").alias("readings"),
        *(F.sum(_reading_value(name)).alias(name) for name in _MEASURES),
        *(F.count(_reading_value(name)).alias(f"{name}_count") for name in _MEASURES),
        F.min(_reading_value("temperature")).alias("min_temperature"),
        F.max(_reading_value("temperature")).alias("max_temperature"),
    )
    return totals.withColumn("temperature", coalesce("forecast", "temperature")).drop(
        "forecast"
    )


def _reading_value(name: str) -> Column:
    return when(isnotnull("event_ts"), col(name))


def _build_conditions_view(facts: DataFrame) -> DataFrame:
    """Build the view from ``_compute_daily_totals`` output. Legacy log rows without counts are single readings."""

    def mean(name: str) -> Column:
        count = coalesce(f"{name}_count", isnotnull(name).cast("bigint"))
        return try_divide(F.sum(name), F.sum(count)).alias(f"avg_{name}")

    readings_by_day = facts.filter("event_ts IS NOT NULL").groupBy(
        "field_id", "field_day"
    )
    daily_stats = readings_by_day.agg(
        F.sum(coalesce("readings", lit(1))).alias("readings"),
        mean("temperature"),
        F.min(coalesce("min_temperature", "temperature")).alias("min_temperature"),
        F.max(coalesce("max_temperature", "temperature")).alias("max_temperature"),
        mean("humidity"),
        mean("ph"),
    )
    return join_daily_forecasts(daily_stats, facts.filter("event_ts IS NULL"))


def live_conditions_flow(lake: Lakehouse) -> Flow:
    """Build the ``field_conditions`` flow. A newer forecast supersedes the older one in that day's aggregates."""
    conditions_table = KeyedTable(
        lake,
        lake.gold.table("field_conditions", TableKind.MATERIALIZED),
        keys=["field_id", "field_day"],
        time="field_day",
        summarise=_compute_daily_totals,
        derive=_build_conditions_view,
    )
    readings, forecasts = (
        lake.silver.table(name).stream()
        for name in ("sensor_curated", "weather_curated")
    )
    combined = union_readings_and_forecasts(readings, forecasts)
    conditions_table.log.declare(
        _compute_daily_totals(
            create_small_dataframe(lake.spark, [], combined.schema)
        ).schema
    )
    return conditions_table.flow(combined)


def field_conditions_incremental(
    spark: SparkSession, data_dir: str, runs: RunFilters = THREE_RUNS
) -> DataFrame:
    """Build the field view incrementally, recomputing only the fields and days with a new reading or forecast."""
    datasets = [SENSOR_READINGS, WEATHER_FORECASTS]
    silver_flows = [curated_readings_flow, curated_forecasts_flow]
    lake = backfill(
        spark, data_dir, datasets, silver_flows, live_conditions_flow, runs=runs
    )
    return lake.gold.table("field_conditions").read()
