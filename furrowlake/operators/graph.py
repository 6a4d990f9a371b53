"""Connected components and PageRank implemented with joins and aggregations, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from furrowlake.operators.joins import lookup_join
from furrowlake.session import checkpoint_dataframe

_STEPS_PER_CHECKPOINT = 4


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each edge's ``high`` endpoint to the minimum of its ``low`` endpoint and that node's neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return (
        lookup_join(edges, min_neighbours, ["low"])
        .select("high", coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        lookup_join(edges, min_neighbours, ["high"])
        .select(high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter("is_high = 1 AND links > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its minimum node ID, given two-column undirected edges.

    Component roots and isolated nodes are omitted. Follows Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): the edge count never grows, and a path of length n converges in about log(n) iterations.
    """
    endpoint_cols = edges.columns
    canonical_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    ).filter("high <> low")
    canonical_edges = checkpoint_dataframe(canonical_edges.distinct())
    while not _is_star_forest(canonical_edges):
        canonical_edges = checkpoint_dataframe(
            _small_star(_large_star(canonical_edges))
        )
    return canonical_edges.toDF("node", "component")


def _hint_shuffle_join(node_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, because a broadcast would collect every node on the driver."""
    return node_df.hint("shuffle_hash")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from edges with ``source``, ``target`` and ``weight``.

    Scores sum to 1, and dangling nodes distribute theirs uniformly. Iteration stops when another step would change no
    node by more than ``tolerance`` times the uniform base mass, bounding each score's relative error by ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_weights = _hint_shuffle_join(
        edges.groupBy("source").agg(F.sum("weight").alias("total"))
    )
    transition_weight = (damping * col("weight") / col("total")).alias("share")
    transitions = checkpoint_dataframe(
        lookup_join(edges, out_weights, ["source"]).select(
            col("source").alias("node"), "target", transition_weight
        )
    )
    source_nodes = _hint_shuffle_join(
        transitions.select("node", lit(True).alias("linked")).distinct()
    )
    state = checkpoint_dataframe(
        nodes.join(source_nodes, "node", "left").withColumns(
            {"mass": lit(1.0), "before": lit(0.0)}
        )
    )
    all_nodes = state.select("node", "linked")

    # Masses are unnormalised scores. The uniform base mass is recomputed only at checkpoints, which changes their
    # scale but not their proportions, and saves a Spark job per step.
    while True:
        node_count, total_mass, dangling_mass, max_delta = state.agg(
            count("*"),
            F.sum("mass"),
            F.sum(when(isnull("linked"), col("mass")).otherwise(0.0)),
            F.max(F.abs(col("mass") - col("before"))),
        ).first()
        base_mass = (
            ((1 - damping) * total_mass + damping * dangling_mass) / node_count
            if node_count
            else 0.0
        )
        if not node_count or max_delta <= base_mass * tolerance / 2:
            return state.select(
                "node",
                try_divide("mass", lit(total_mass).cast("double")).alias("score"),
            )
        for _ in range(_STEPS_PER_CHECKPOINT - 1):
            state = _page_rank_step(
                state, transitions, all_nodes.withColumn("before", lit(0.0)), base_mass
            )
        state = checkpoint_dataframe(
            _page_rank_step(
                state,
                transitions,
                state.select("node", "linked", col("mass").alias("before")),
                base_mass,
            )
        )


def _page_rank_step(
    state: DataFrame,
    transitions: DataFrame,
    node_attributes: DataFrame,
    base_mass: float,
) -> DataFrame:
    contributions = lookup_join(
        transitions, _hint_shuffle_join(state.select("node", "mass")), ["node"], "inner"
    ).select(col("target").alias("node"), (col("mass") * col("share")).alias("mass"))
    return (
        node_attributes.withColumn("mass", lit(base_mass))
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("linked").alias("linked"),
            F.sum("mass").alias("mass"),
            F.max("before").alias("before"),
        )
    )
