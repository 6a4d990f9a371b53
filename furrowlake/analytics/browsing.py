"""Product browsing analytics: co-viewed products and PageRank over the navigation graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from furrowlake.operators.graph import page_rank
from furrowlake.operators.joins import lookup_join
from furrowlake.operators.ordered import SkewAwareWindow, lead_value
from furrowlake.operators.pairs import find_frequent_pairs
from furrowlake.session import checkpoint_dataframe
from furrowlake.silver.events import CLEAN_EVENTS_SQL, read_exported_events

_PRODUCT_VIEW_FILTER = (
    "event_type = 'view_product' AND session_id IS NOT NULL AND product_id IS NOT NULL"
)


def find_co_viewed_products(events: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Find product pairs co-viewed in at least ``min_sessions`` sessions. A ``lift`` of 1 indicates independence."""
    views = checkpoint_dataframe(
        events.filter(_PRODUCT_VIEW_FILTER)
        .select("session_id", "product_id")
        .distinct()
    )
    total_sessions = views.agg(count_distinct("session_id")).scalar()
    sessions_per_product = views.groupBy("product_id").count()
    pairs = find_frequent_pairs(views.toDF("basket", "item"), min_sessions).toDF(
        "product_a", "product_b", "sessions_both"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            sessions_per_product.toDF(f"product_{side}", f"sessions_{side}"),
            [f"product_{side}"],
        )
    return pairs.withColumn(
        "lift",
        col("sessions_both") / col("sessions_a") * total_sessions / col("sessions_b"),
    )


def build_navigation_edges(views: DataFrame) -> DataFrame:
    """Build weighted navigation edges from distinct product views, excluding self-loops.

    ``weight`` is the number of times ``target`` is viewed directly after ``source`` within a session.
    """
    return (
        SkewAwareWindow(views, ["session_id"], ["event_ts", "product_id"])
        .scan(views, target=lead_value("product_id"))
        .filter("product_id <> target")
        .groupBy(col("product_id").alias("source"), "target")
        .agg(count("*").alias("weight"))
    )


def compute_navigation_pagerank(events: DataFrame) -> DataFrame:
    """Compute each viewed product's PageRank ``score`` and total ``inbound`` edge weight in the navigation graph."""
    views = events.filter(_PRODUCT_VIEW_FILTER).select(
        "session_id", "event_ts", "product_id"
    )
    edges = checkpoint_dataframe(build_navigation_edges(views.distinct()))
    scores = page_rank(views.select(col("product_id").alias("node")).distinct(), edges)
    inbound = (
        edges.groupBy(col("target").alias("node"))
        .agg(F.sum("weight").alias("inbound"))
        .hint("merge")
    )
    return (
        scores.join(inbound, "node", "left")
        .fillna(0, ["inbound"])
        .withColumnRenamed("node", "product_id")
    )


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs co-viewed in at least three exported sessions, with no limit on session length."""
    return find_co_viewed_products(read_exported_events(spark, data_dir))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the navigation graph of the exported events."""
    return compute_navigation_pagerank(read_exported_events(spark, data_dir))


VIEWS_SQL = f"SELECT session_id, event_ts, product_id FROM ({CLEAN_EVENTS_SQL}) WHERE {_PRODUCT_VIEW_FILTER}"
CO_VIEWED_PRODUCTS_SQL = f"""
WITH views AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM (SELECT DISTINCT session_id, product_id FROM ({VIEWS_SQL}))
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions_both, a.sessions AS sessions_a,
       b.sessions AS sessions_b,
       count(*) * (SELECT count(DISTINCT session_id) FROM views) / (a.sessions * b.sessions) AS lift
FROM views a JOIN views b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, sessions_a, sessions_b HAVING count(*) >= 3
"""
