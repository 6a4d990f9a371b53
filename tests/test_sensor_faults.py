from furrowlake.models.sensor_faults import classify_probe_health
from furrowlake.session import create_small_dataframe
from furrowlake.silver.sensors import READING_SCHEMA
from furrowlake.silver.weather import FORECAST_SCHEMA
from tests.measures import find_broadcast_joins
from tests.support import at


def test_does_not_broadcast_field_or_probe_tables(spark):
    timestamp = at("2026-01-01")
    readings_df = create_small_dataframe(
        spark, [(1, "N1", "F1", None, timestamp, 5.0, 60.0, 7.0)], READING_SCHEMA
    )
    forecasts_df = create_small_dataframe(
        spark, [("F1", timestamp, timestamp, 4.0, None)], FORECAST_SCHEMA
    )
    joins = find_broadcast_joins(
        lambda: classify_probe_health(readings_df, forecasts_df)
    )
    assert [join for join in joins if "field_id" in join or "sensor_id" in join] == []
