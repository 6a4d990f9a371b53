from datetime import timedelta

import pytest

from furrowlake import run_flows
from furrowlake.gold.fields import compute_conditions_by_day
from furrowlake.live.field_days import (
    live_conditions_flow,
    union_readings_and_forecasts,
)
from furrowlake.session import create_small_dataframe
from furrowlake.silver.sensors import READING_SCHEMA
from furrowlake.silver.weather import FORECAST_SCHEMA
from furrowlake.streaming.keyed_tables import fact_log
from tests.support import assert_rows_equal, at


@pytest.mark.parametrize("logged_singly", [0, 3])
def test_batch_preaggregates_readings_into_one_fact_per_field_and_day(
    spark, lake, logged_singly
):
    day = at("2026-01-01")
    view = lake.gold.table("field_conditions")
    rows = [
        (
            hour,
            "N1",
            "F1",
            "C1",
            day + timedelta(hours=hour),
            hour / 2,
            50.0 + hour,
            7.0,
        )
        for hour in range(24)
    ]
    earlier_df, later_df = (
        create_small_dataframe(spark, batch, READING_SCHEMA)
        for batch in (rows[:logged_singly], rows[logged_singly:])
    )
    forecasts_df = create_small_dataframe(
        spark,
        [("F1", day, day, 4.0, 1.0)] * 2 + [("F2", day, day, None, None)],
        FORECAST_SCHEMA,
    )
    if logged_singly:
        facts_df = union_readings_and_forecasts(earlier_df, forecasts_df)
        fact_log(view).declare(facts_df.schema).append(facts_df)
    lake.silver.table("sensor_curated").declare(later_df.schema).append(later_df)
    lake.silver.table("weather_curated").declare(forecasts_df.schema).append(
        forecasts_df
    )
    run_flows([live_conditions_flow(lake)])
    assert_rows_equal(
        view.read(), compute_conditions_by_day(earlier_df.union(later_df), forecasts_df)
    )
    assert (
        fact_log(view).read().filter("event_ts IS NOT NULL").count()
        == logged_singly + 1
    )
