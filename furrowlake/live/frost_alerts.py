"""Frost alerts per sensor. Separate open and close thresholds (hysteresis) prevent flapping around freezing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, least, when

from furrowlake.bronze.backfill import THREE_RUNS, RunFilters, backfill
from furrowlake.operators.joins import lookup_join
from furrowlake.operators.ordered import SkewAwareWindow, max_before
from furrowlake.operators.sieve import SINCE
from furrowlake.silver.sensors import VALID_READINGS_SQL, read_sensor_stream
from furrowlake.sources.exports import SENSOR_READINGS
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow
from furrowlake.streaming.keyed_tables import KeyedTable

ALERT_OPEN_CELSIUS = 0
ALERT_CLOSE_CELSIUS = 2


def frost_alerts(readings: DataFrame) -> DataFrame:
    """Return one row per alert, with a null ``closed_at`` while open. Timestamp ties use the lowest temperature.

    An alert is open whenever the last cold reading is later than the last warm one. This reduces the state machine to
    two running maxima, and the last warm timestamp also serves as the grouping key for an alert's readings.
    """
    event_ts = col("event_ts")
    temperature = col("temperature")
    is_cold = temperature <= ALERT_OPEN_CELSIUS
    is_warm = temperature >= ALERT_CLOSE_CELSIUS
    points = readings.groupBy("sensor_id", "event_ts").agg(
        F.min(temperature).alias("temperature")
    )
    was_open = coalesce(
        col("last_cold") > col("last_warm"), col("last_cold").isNotNull()
    )
    return (
        SkewAwareWindow(points, ["sensor_id"], ["event_ts"])
        .scan(
            points,
            last_cold=max_before(when(is_cold, event_ts)),
            last_warm=max_before(when(is_warm, event_ts)),
        )
        .filter(is_cold | was_open)
        .groupBy("sensor_id", "last_warm")
        .agg(
            F.min(event_ts).alias("opened_at"),
            F.max(when(is_warm, event_ts)).alias("closed_at"),
            count_if(~is_warm).alias("points"),
            F.min(temperature).alias("min_temperature"),
        )
        .drop("last_warm")
    )


class FrostAlerts(KeyedTable):
    """The ``frost_alerts`` table. Alerts that closed before their sensor's earliest new reading are not recomputed."""

    def __init__(self, lake: Lakehouse):
        table = lake.gold.table("frost_alerts", TableKind.STREAMING)
        super().__init__(
            lake, table, keys=["sensor_id"], position="event_ts", derive=frost_alerts
        )

    def unsettled(self) -> Column:
        return isnull("closed_at") | (col("closed_at") >= col(SINCE))

    def resumed(
        self, new_facts: DataFrame, facts: DataFrame, stale: DataFrame
    ) -> DataFrame:
        alert_starts = stale.groupBy("sensor_id").agg(
            F.min("opened_at").alias("opened_at")
        )
        return lookup_join(facts, alert_starts, ["sensor_id"]).filter(
            col("event_ts") >= least(SINCE, "opened_at")
        )


def frost_alerts_flow(lake: Lakehouse) -> Flow:
    """Build the flow that maintains ``frost_alerts`` from new valid readings."""
    return FrostAlerts(lake).flow(
        read_sensor_stream(lake).select("sensor_id", "event_ts", "temperature")
    )


def stream_field_alerts(
    spark: SparkSession, data_dir: str, runs: RunFilters = THREE_RUNS
) -> DataFrame:
    """Compute frost alerts incrementally from the sensor stream. Late readings update the affected alerts."""
    lake = backfill(spark, data_dir, [SENSOR_READINGS], frost_alerts_flow, runs=runs)
    return lake.gold.table("frost_alerts").read()


FROST_ALERTS_SQL = f"""
WITH points AS (
    SELECT sensor_id, event_ts, min(temperature) AS temperature FROM ({VALID_READINGS_SQL}) GROUP BY ALL
), alerts AS (
    SELECT cold.sensor_id, min(cold.event_ts) AS opened_at, warm.event_ts AS closed_at
    FROM (FROM points WHERE temperature <= 0) cold
    ASOF LEFT JOIN (FROM points WHERE temperature >= 2) warm
        ON cold.sensor_id = warm.sensor_id AND cold.event_ts < warm.event_ts
    GROUP BY ALL
)
SELECT alerts.*, count(*) AS points, min(temperature) AS min_temperature
FROM alerts JOIN points USING (sensor_id)
WHERE event_ts >= opened_at AND (closed_at IS NULL OR event_ts < closed_at)
GROUP BY ALL
"""
