"""Split field telemetry into a table of valid readings and a quarantine table that records the failed rules."""

from pyspark.sql import DataFrame, SparkSession

from furrowlake.bronze.backfill import backfill
from furrowlake.functions.casts import conform_to_schema
from furrowlake.operators.quality import filter_valid_rows, filter_invalid_rows
from furrowlake.sources.exports import SENSOR_READINGS
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow, append_flow

READING_SCHEMA = (
    "reading_id bigint, sensor_id string, field_id string, customer_id string, event_ts timestamp,"
    " temperature double, humidity double, ph double"
)

# NaN sorts above every number, so it fails the range checks, as do null and infinite values.
READING_RULES = {
    "valid_humidity": "humidity BETWEEN 0 AND 100",
    "valid_keys": "field_id IS NOT NULL AND event_ts IS NOT NULL",
    "valid_ph": "ph BETWEEN 0 AND 14",
    "valid_temperature": "temperature BETWEEN -30 AND 60",
}


def get_valid_readings(raw_df: DataFrame) -> DataFrame:
    """Return typed readings that pass all rules. Duplicates are kept."""
    return filter_valid_rows(conform_to_schema(raw_df, READING_SCHEMA), READING_RULES)


def read_exported_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid readings directly from the export. The rows match ``sensor_curated``."""
    return get_valid_readings(SENSOR_READINGS.read(spark, data_dir))


def read_sensor_stream(lake: Lakehouse) -> DataFrame:
    """Return a stream of valid readings from the bronze table."""
    return get_valid_readings(lake.bronze.table("sensor_raw").stream())


def curated_readings_flow(lake: Lakehouse) -> Flow:
    """Build the flow that appends new valid readings to ``sensor_curated``, clustered by customer and time."""
    table = lake.silver.table(
        "sensor_curated", TableKind.STREAMING, cluster_by=("customer_id", "event_ts")
    )
    return append_flow(read_sensor_stream(lake), table, lake.meta)


def quarantined_readings_flow(lake: Lakehouse) -> Flow:
    """Build the flow that appends new invalid readings to ``sensor_quarantine`` with their ``failed_rules``."""
    readings_df = conform_to_schema(
        lake.bronze.table("sensor_raw").stream(), READING_SCHEMA
    )
    table = lake.silver.table("sensor_quarantine", TableKind.STREAMING)
    return append_flow(
        filter_invalid_rows(readings_df, READING_RULES, reasons="failed_rules"),
        table,
        lake.meta,
    )


def sensor_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid readings into a table clustered by customer and time."""
    return (
        backfill(spark, data_dir, [SENSOR_READINGS], curated_readings_flow)
        .silver.table("sensor_curated")
        .read()
    )


def sensor_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invalid readings into a quarantine table, along with the rules they failed."""
    lake = backfill(spark, data_dir, [SENSOR_READINGS], quarantined_readings_flow)
    return lake.silver.table("sensor_quarantine").read()


CHECKED_READINGS_SQL = """
SELECT * EXCLUDE (drop_no), concat_ws(',',
    CASE WHEN humidity BETWEEN 0 AND 100 THEN NULL ELSE 'valid_humidity' END,
    CASE WHEN field_id IS NULL OR event_ts IS NULL THEN 'valid_keys' END,
    CASE WHEN ph BETWEEN 0 AND 14 THEN NULL ELSE 'valid_ph' END,
    CASE WHEN temperature BETWEEN -30 AND 60 THEN NULL ELSE 'valid_temperature' END) AS failed_rules
FROM sensor_readings
"""
VALID_READINGS_SQL = f"SELECT * EXCLUDE (failed_rules) FROM ({CHECKED_READINGS_SQL}) WHERE failed_rules = ''"
QUARANTINED_READINGS_SQL = (
    f"SELECT * FROM ({CHECKED_READINGS_SQL}) WHERE failed_rules <> ''"
)
