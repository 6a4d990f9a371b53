"""Exact co-occurrence counts for frequent item pairs, without generating every pair in very large baskets.

This is a set-overlap join with a prefix filter. A pair with ``min_support`` shared baskets has at least one that is
not among the ``min_support - 1`` largest baskets of either item. Each item's largest baskets are therefore deferred:
candidate pairs come from the remaining baskets, and deferred baskets are only probed for those candidates. An outlier
basket containing every item, such as a crawler's, causes no pair explosion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from furrowlake.operators.joins import lookup_join
from furrowlake.operators.ranks import top_per_group
from furrowlake.session import checkpoint_dataframe

# Up to this size, self-joining a basket's items is cheaper than probing it later.
SMALL_BASKET_SIZE = 32
_BLOCK_ITEMS = 256


def find_frequent_pairs(
    df: DataFrame, min_support: int, small_basket_size: int = SMALL_BASKET_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose shared basket count, ``together``, is at least ``min_support``.

    ``df`` must contain distinct, non-null (``basket``, ``item``) pairs. It is scanned several times.
    """
    frequent_items_df = (
        df.groupBy("item").count().filter(col("count") >= min_support).select("item")
    )
    basket_items_df = lookup_join(df, frequent_items_df, ["item"], "left_semi")
    large_baskets_df = (
        basket_items_df.groupBy("basket")
        .count()
        .filter(col("count") > small_basket_size)
    )
    largest_first = [desc("count"), col("basket")]
    large_basket_items_df = checkpoint_dataframe(
        lookup_join(basket_items_df, large_baskets_df, ["basket"], "inner")
    )
    deferred_df = top_per_group(
        large_basket_items_df, ["item"], largest_first, min_support - 1
    ).select("basket", "item")

    candidates_df = _count_in_blocks(
        basket_items_df.join(deferred_df, ["basket", "item"], "left_anti")
    )
    # Each collected list has at most min_support - 1 elements.
    deferred_lists_df = deferred_df.groupBy("item").agg(collect_list("basket"))
    for side in "ab":
        candidates_df = lookup_join(
            candidates_df,
            deferred_lists_df.toDF(f"item_{side}", f"aside_{side}"),
            [f"item_{side}"],
        )
    deferred_a, deferred_b = (coalesce(f"aside_{side}", array()) for side in "ab")
    probe_baskets = array_union(deferred_a, deferred_b)
    # An item is known to be in its own deferred baskets, so only probe for the other item.
    other_item = when(
        array_contains(deferred_a, col("basket")), col("item_b")
    ).otherwise(col("item_a"))
    return (
        candidates_df.filter(col("together") + size(probe_baskets) >= min_support)
        .withColumn("basket", explode_outer(probe_baskets))
        .withColumn("item", other_item)
        .join(large_basket_items_df, ["basket", "item"], "left")
        .groupBy("item_a", "item_b")
        .agg((F.max("together") + count("count")).alias("together"))
        .filter(col("together") >= min_support)
    )


def _count_in_blocks(basket_items_df: DataFrame) -> DataFrame:
    """Count shared baskets per item pair, splitting large baskets into blocks to parallelize the self-join."""
    block_counts_df = basket_items_df.groupBy("basket").agg(
        ceil(count("*") / _BLOCK_ITEMS).alias("blocks")
    )
    blocks_df = lookup_join(
        basket_items_df, block_counts_df, ["basket"], "inner"
    ).select(
        "basket",
        "item",
        pmod(xxhash64("item"), "blocks").alias("own_block"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("other_block"),
    )
    left_df = blocks_df.toDF("basket", "item_a", "row", "column")
    right_df = blocks_df.toDF("basket", "item_b", "column", "row")
    pairs_df = left_df.join(right_df, ["basket", "row", "column"]).filter(
        "item_a < item_b"
    )
    return pairs_df.groupBy("item_a", "item_b").agg(count("*").alias("together"))
