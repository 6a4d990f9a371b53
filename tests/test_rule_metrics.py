from pyspark.sql.functions import lit

from furrowlake import run_flows
from furrowlake.audits.rule_metrics import rule_metrics_flow, aggregate_rule_metrics
from furrowlake.session import create_small_dataframe
from furrowlake.silver.events import EVENT_RULES
from tests.support import assert_rows_equal


def test_metrics_flow_streams_and_counts_only_rule_results(spark, lake):
    rows = [
        ("E1", "C1", "2026-01-01T00:00:00"),
        ("E2", None, "2026-01-01T00:00:00"),
        ("E3", "C1", None),
    ]
    events_df = create_small_dataframe(
        spark, rows, "event_id string, customer_id string, event_ts string"
    )
    lake.bronze.table("events_raw").declare(events_df.schema).append(events_df)
    flow = rule_metrics_flow(lake, "events", EVENT_RULES, "run_no", lit(1))
    assert [dtype for _, dtype in flow.source().drop("dataset", "run_no").dtypes] == [
        "boolean"
    ]
    run_flows([flow])
    assert_rows_equal(
        aggregate_rule_metrics(lake, "run_no"),
        [("events", "valid_events_record", 1, 1, 2)],
    )
