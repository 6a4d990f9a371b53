from furrowlake.analytics.browsing import compute_navigation_pagerank
from tests.measures import find_broadcast_joins


def test_does_not_broadcast_product_tables(spark):
    events_df = spark.range(7).selectExpr(
        "'S1' AS session_id",
        "timestamp_seconds(id) AS event_ts",
        "string(id % 3) AS product_id",
        "'view_product' AS event_type",
    )
    assert find_broadcast_joins(lambda: compute_navigation_pagerank(events_df)) == []
