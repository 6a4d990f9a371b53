"""Item-to-item recommendations based on customers' transitions between products.

A candidate is scored by its strongest link to a product the customer has seen. Unlinked candidates fall back to a
lower, popularity-based score. The top-k search is exact but terminates early: each product's links are sorted by
descending affinity, the first few give a provisional top k, and a list is scanned further only while its links still
outrank the customer's k-th candidate.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    log1p,
    sequence,
    struct,
    when,
)

from furrowlake.operators.joins import lookup_join
from furrowlake.operators.ordered import SkewAwareWindow, lead_value, sum_before
from furrowlake.operators.ranks import top_per_group
from furrowlake.session import checkpoint_dataframe
from furrowlake.silver.events import CLEAN_EVENTS_SQL, read_exported_events

TRAINED_UNTIL = datetime(2026, 3, 9, tzinfo=UTC)
INTERACTION_EVENT_TYPES = ("view_product", "add_to_cart", "purchase")

# Added to each product's transition total, so that 1 transition out of 2 scores lower than 50 out of 100.
_AFFINITY_SHRINKAGE = 20
_RANKS_PER_BLOCK = 1000
_LINKS_PER_PAGE = 32
# Approximate factor by which the scan depth of the remaining link lists grows on each iteration.
_DEPTH_GROWTH_FACTOR = 8


def compute_product_affinities(interactions: DataFrame) -> DataFrame:
    """Compute the ``affinity`` and ``rank`` of each ``related`` product from transitions in either direction."""
    distinct_interactions = interactions.select(
        "customer_id", "event_ts", "product_id"
    ).distinct()
    transitions = checkpoint_dataframe(
        SkewAwareWindow(
            distinct_interactions, ["customer_id"], ["event_ts", "product_id"]
        )
        .scan(distinct_interactions, related=lead_value("product_id"))
        .filter("product_id <> related")
        .selectExpr(
            "stack(2, product_id, related, related, product_id) AS (product_id, related)"
        )
        .groupBy("product_id", "related")
        .count()
    )
    totals = transitions.groupBy("product_id").agg(F.sum("count").alias("total"))
    ranked = _add_rank(
        transitions.withColumn("order", -col("count")),
        "product_id",
        ["order", "related"],
    )
    affinity = (col("count") / (col("total") + _AFFINITY_SHRINKAGE)).alias("affinity")
    return lookup_join(ranked, totals, ["product_id"]).select(
        "product_id", "rank", "related", affinity
    )


def _add_rank(df: DataFrame, partition_key: str, order_by: list[str]) -> DataFrame:
    return (
        SkewAwareWindow(df, [partition_key], order_by)
        .scan(df, rank=sum_before(lit(1)))
        .withColumn("rank", col("rank") + 1)
    )


def rank_by_popularity(seen: DataFrame) -> DataFrame:
    """Rank products by descending customer count, starting at 1."""
    products = (
        seen.groupBy("product_id")
        .agg((-F.count("*")).alias("order"))
        .withColumn("listed", col("order") < 0)
    )
    return _add_rank(products, "listed", ["order", "product_id"]).select(
        "product_id", "rank"
    )


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``rank`` from 1 to ``last``, in blocks to spread the work across tasks."""
    blocks = df.withColumn(
        "first", explode(sequence(lit(1), "last", lit(_RANKS_PER_BLOCK)))
    )
    block_ranks = sequence("first", least(col("first") + _RANKS_PER_BLOCK - 1, "last"))
    return (
        blocks.repartition(*blocks.columns)
        .withColumn("rank", explode(block_ranks))
        .drop("first", "last")
    )


def _page_for_rank(rank_col: str) -> Column:
    return floor((col(rank_col) - 1) / _LINKS_PER_PAGE)


def _paginate_links(links: DataFrame) -> DataFrame:
    """Group each product's links into bounded pages, so that one shuffled row can fetch many links."""
    page_links = collect_list(struct("rank", "related", "affinity")).alias("links")
    return links.groupBy("product_id", _page_for_rank("rank").alias("page")).agg(
        page_links
    )


def _beats_top_k_threshold() -> Column:
    """Return whether a link outranks the customer's k-th candidate, or the customer has fewer than k candidates."""
    score, threshold = col("score"), col("bar")
    return (
        threshold.isNull()
        | (score > threshold.score)
        | ((score == threshold.score) & (col("related") < threshold.product_id))
    )


def _read_links(scan_ranges: DataFrame, pages: DataFrame) -> DataFrame:
    """Fetch each requested product's links ranked ``first`` to ``last`` that beat the top-k threshold ``bar``."""
    page_requests = scan_ranges.withColumn(
        "page", explode(sequence(_page_for_rank("first"), _page_for_rank("last")))
    )
    return (
        lookup_join(page_requests.hint("merge"), pages, ["product_id", "page"], "inner")
        .select(*scan_ranges.columns, inline("links"))
        .filter("rank BETWEEN first AND last")
        .withColumn("score", F.round(1 + col("interest") * col("affinity"), 12))
        .filter(_beats_top_k_threshold())
        .drop("first", "bar")
    )


def _top_unseen_products(
    candidates: DataFrame, seen: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top ``count`` candidates by maximum ``score``, excluding products in ``seen``."""
    unseen = (
        candidates.unionByName(
            seen.withColumn("met", lit(True)), allowMissingColumns=True
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("met").alias("met"))
        .filter("met IS NULL")
    )
    top_k = top_per_group(
        unseen, ["customer_id"], [desc("score"), col("product_id")], count
    )
    return top_k.select("customer_id", "place", "product_id", "score")


def _filter_by_customers(
    df: DataFrame, customers: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose customer appears in ``customers``, or exclude them with ``left_anti``."""
    return lookup_join(
        df, customers.select("customer_id").distinct(), ["customer_id"], how
    )


def _top_related_products(
    seen: DataFrame, seen_counts: DataFrame, links: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top ``count`` unseen products among those linked to products they have seen."""
    pages = checkpoint_dataframe(_paginate_links(links))
    null_threshold = when(lit(False), struct(lit(0.0).alias("score"), "product_id"))
    initial_range = {
        "first": lit(1),
        "last": ceil(2 * count / col("size")) + 1,
        "bar": null_threshold,
    }
    scan_ranges = (
        lookup_join(seen, seen_counts.hint("merge"), ["customer_id"])
        .withColumns(initial_range)
        .drop("size")
    )
    completed = provisional = seen.selectExpr(
        "customer_id", "0 AS place", "product_id", "interest AS score"
    ).limit(0)
    pending_seen = seen
    while True:
        scored_links = _read_links(scan_ranges, pages)
        candidates = scored_links.selectExpr(
            "customer_id", "related AS product_id", "score"
        ).union(provisional.drop("place"))
        top_k = checkpoint_dataframe(
            _top_unseen_products(candidates, pending_seen, count)
        )
        thresholds = top_k.filter(col("place") == count).select(
            "customer_id", struct("score", "product_id").alias("bar")
        )
        scan_ranges = checkpoint_dataframe(
            lookup_join(
                scored_links.filter("rank = last"),
                thresholds.hint("merge"),
                ["customer_id"],
            )
            .filter(_beats_top_k_threshold())
            .withColumns(
                {
                    "first": col("rank") + 1,
                    "last": col("rank") * _DEPTH_GROWTH_FACTOR + count,
                }
            )
            .select(scan_ranges.columns)
        )
        if scan_ranges.isEmpty():
            return completed.union(top_k)
        completed = completed.union(
            _filter_by_customers(top_k, scan_ranges, "left_anti")
        )
        provisional = _filter_by_customers(top_k, scan_ranges)
        pending_seen = _filter_by_customers(seen, scan_ranges)


def recommend(events: DataFrame, cutoff: datetime, count: int = 10) -> DataFrame:
    """Recommend the top ``count`` products unseen as of ``cutoff`` to each customer with an earlier interaction."""
    interactions = events.filter(
        col("event_type").isin(*INTERACTION_EVENT_TYPES)
        & col("product_id").isNotNull()
        & (col("event_ts") < cutoff)
    )
    seen = checkpoint_dataframe(
        interactions.groupBy("customer_id", "product_id").agg(
            log1p(F.count("*")).alias("interest")
        )
    )
    seen_counts = checkpoint_dataframe(
        seen.groupBy("customer_id").agg(F.count("*").alias("size"))
    )
    top_related = checkpoint_dataframe(
        _top_related_products(
            seen, seen_counts, compute_product_affinities(interactions), count
        )
    )

    # Fall back to popularity for customers with fewer than k results. With n seen products, the top n + k suffice.
    fallback_customers = checkpoint_dataframe(
        _filter_by_customers(
            seen_counts, top_related.filter(col("place") == count), "left_anti"
        )
    )
    requested_ranks = _explode_ranks(
        fallback_customers.select("customer_id", (col("size") + count).alias("last"))
    )
    popular = lookup_join(
        requested_ranks.hint("merge"), rank_by_popularity(seen), ["rank"], "inner"
    )
    candidates = popular.select(
        "customer_id", "product_id", F.round(1 / col("rank"), 12).alias("score")
    )
    with_fallback = _top_unseen_products(
        candidates.union(
            _filter_by_customers(top_related, fallback_customers).drop("place")
        ),
        _filter_by_customers(seen, fallback_customers),
        count,
    )
    return _filter_by_customers(top_related, fallback_customers, "left_anti").union(
        with_fallback
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Recommend ten unseen products to each customer in the exported events."""
    return recommend(read_exported_events(spark, data_dir), cutoff)


SEEN_PRODUCTS_SQL = f"""
SELECT DISTINCT customer_id, product_id, event_ts < '2026-03-09' AS in_training
FROM ({CLEAN_EVENTS_SQL}) WHERE product_id IS NOT NULL AND event_type IN {INTERACTION_EVENT_TYPES}
"""
