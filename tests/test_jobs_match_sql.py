"""Check each job that has a SQL equivalent against DuckDB, using exports with nulls, duplicates, late rows and skew."""

import pytest

from furrowlake.analytics import (
    attribution,
    browsing,
    buyers,
    funnel,
    order_states,
    purchases,
    status_transitions,
    stock_levels,
    telemetry,
)
from furrowlake.audits import (
    change_log,
    lateness,
    orphans,
    rule_metrics,
    schema_drift,
    topic_offsets,
)
from furrowlake.bronze import channel_partitions, topics
from furrowlake.gold import customers, fields, sales, stock
from furrowlake.ingest.spec import load_packaged_flow
from furrowlake.live import (
    abandoned_carts,
    customer_figures,
    daily_sales,
    event_dedup,
    field_days,
    frost_alerts,
    hourly_activity,
    purchase_matches,
    status_totals,
    visits,
)
from furrowlake.models import forecast_bias
from furrowlake.operators.ordered import HOT_KEY_ROWS_SETTING
from furrowlake.plans import shop
from furrowlake.session import configured
from furrowlake.silver import (
    event_publishing,
    event_repair,
    events,
    inventory,
    order_topic,
    orders,
    products,
    sensors,
    weather,
)
from furrowlake.sources.brokers import create_archive_broker
from tests.support import assert_matches_sql, running_ahead

SQL_BY_JOB = {
    events.events_curated: events.CLEAN_EVENTS_SQL,
    events.events_quarantine: events.QUARANTINED_EVENTS_SQL,
    orders.orders_curated: orders.ORDER_HISTORY_SQL,
    orders.orders_history_rebuild: orders.ORDER_HISTORY_SQL,
    orders.orders_quarantine: orders.QUARANTINED_CHANGES_SQL,
    orders.orders_upsert: orders.CURRENT_ORDERS_SQL,
    sensors.sensor_curated: sensors.VALID_READINGS_SQL,
    sensors.sensor_quarantine: sensors.QUARANTINED_READINGS_SQL,
    inventory.inventory_curated: inventory.TYPED_SNAPSHOTS_SQL,
    products.products_curated: products.PRODUCT_HISTORY_SQL,
    weather.weather_curated: weather.TYPED_FORECASTS_SQL,
    event_publishing.topic_round_trip: event_publishing.PUBLISHED_TOTALS_SQL,
    event_repair.quarantine_replay: event_repair.REPAIRED_EVENTS_SQL,
    customers.customer_360: customers.CUSTOMER_VIEW_SQL,
    customer_figures.customer_360_incremental: customers.CUSTOMER_VIEW_SQL,
    customers.customer_360_changes: customers.CUSTOMER_CHANGES_SQL,
    fields.field_conditions: fields.CONDITIONS_BY_DAY_SQL,
    sales.daily_sales_summary: sales.SALES_BY_DAY_SQL,
    daily_sales.daily_sales_incremental: sales.SALES_BY_DAY_SQL,
    field_days.field_conditions_incremental: fields.CONDITIONS_BY_DAY_SQL,
    stock.current_stock: stock.STOCK_WITH_DETAILS_SQL,
    shop.row_count_audit: shop.SHOP_ROW_COUNTS_SQL,
    topics.ingest_topic_from_offsets: topics.REPLAYED_TOPIC_SQL,
    channel_partitions.partition_by_column: channel_partitions.CHANNEL_PARTITIONS_SQL,
    rule_metrics.quality_rule_metrics: rule_metrics.RULE_TOTALS_SQL,
    schema_drift.schema_drift_report: schema_drift.JSON_FIELD_OCCURRENCES_SQL,
    change_log.layer_reconciliation: change_log.RECONCILIATION_SQL,
    change_log.change_log_audit: change_log.LOG_ANOMALIES_SQL,
    topic_offsets.topic_offset_audit: topic_offsets.PARTITION_HEALTH_SQL,
    lateness.delivery_lateness: lateness.LATENESS_BY_DELIVERY_SQL,
    orphans.orphan_id_audit: orphans.ORPHAN_COUNTS_SQL,
    event_dedup.stream_event_dedup: event_dedup.DISTINCT_EVENTS_SQL,
    hourly_activity.stream_hourly_activity: hourly_activity.ACTIVITY_BY_HOUR_SQL,
    visits.stream_customer_visits: visits.VISITS_SQL,
    purchase_matches.stream_purchase_order_match: purchase_matches.PURCHASE_MATCHES_SQL,
    abandoned_carts.stream_abandoned_carts: abandoned_carts.ABANDONED_CARTS_SQL,
    frost_alerts.stream_field_alerts: frost_alerts.FROST_ALERTS_SQL,
    status_totals.stream_status_totals: status_totals.STATUS_TOTALS_SQL,
    order_states.orders_as_of: order_states.ORDERS_AT_QUARTER_ENDS_SQL,
    order_states.order_backlog_daily: order_states.BACKLOG_BY_DAY_SQL,
    status_transitions.order_status_transitions: status_transitions.TRANSITION_STATS_SQL,
    purchases.purchases_priced_as_of: purchases.PRICED_PURCHASES_SQL,
    purchases.top_products_weekly: purchases.WEEKLY_BEST_SELLERS_SQL,
    attribution.order_attribution: attribution.LAST_TOUCH_ATTRIBUTION_SQL,
    funnel.session_funnel: funnel.FUNNEL_BY_CHANNEL_SQL,
    buyers.cohort_retention: buyers.RETENTION_BY_COHORT_SQL,
    buyers.customer_rfm_scores: buyers.RFM_SCORES_SQL,
    browsing.products_viewed_together: browsing.CO_VIEWED_PRODUCTS_SQL,
    stock_levels.stock_valuation: stock_levels.INVENTORY_VALUATION_SQL,
    stock_levels.stock_days_of_cover: stock_levels.DAYS_OF_COVER_SQL,
    stock_levels.stockout_episodes: stock_levels.STOCKOUT_PERIODS_SQL,
    telemetry.readings_with_forecast: telemetry.FORECASTS_AS_OF_SQL,
    telemetry.sensor_hourly_gap_fill: telemetry.HOURLY_SERIES_SQL,
    telemetry.sensor_spike_detection: telemetry.TEMPERATURE_SPIKES_SQL,
    forecast_bias.forecast_bias_correction: forecast_bias.BIAS_MODELS_SQL,
}


@pytest.fixture(scope="module")
def results(request, spark, rough_data):
    with (
        configured(spark, {HOT_KEY_ROWS_SETTING: 500}),
        running_ahead(request, "job", lambda job: job(spark, rough_data)) as futures,
    ):
        yield futures


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(job, results, rough_data, capsys):
    result_df = results[job].result()
    assert_matches_sql(result_df, SQL_BY_JOB[job], rough_data)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
        if node in plan
    ]


def test_json_topic_matches_reference_sql(spark, lake, rough_data):
    bronze_df = topics.consume(
        lake,
        create_archive_broker(spark, rough_data),
        load_packaged_flow("topics", "sensors_json_raw"),
    )
    assert_matches_sql(
        bronze_df.drop("_ingested_at"), topics.JSON_TOPIC_SQL, rough_data
    )


def test_cdc_topic_matches_reference_sql(spark, lake, rough_data):
    order_topic.consume_change_topic(lake, create_archive_broker(spark, rough_data))
    assert_matches_sql(
        lake.silver.table("orders_curated").read(),
        order_topic.TOPIC_ORDER_HISTORY_SQL,
        rough_data,
    )
