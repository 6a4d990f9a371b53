"""Identity resolution for customer and guest ids that share sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from furrowlake.operators.graph import connected_components
from furrowlake.operators.joins import lookup_join
from furrowlake.session import checkpoint_dataframe
from furrowlake.silver.events import read_exported_events


def build_identity_clusters(events: DataFrame) -> DataFrame:
    """Return each id with its cluster's minimum id and size. Ids are linked transitively through shared sessions.

    Each id is linked only to the minimum id in each of its sessions. This gives the same connected components as
    linking all pairs, with one edge per id even when thousands of ids share a session.
    """
    session_customers = checkpoint_dataframe(
        events.select("session_id", "customer_id").distinct()
    )
    anchors = (
        session_customers.dropna(subset=["session_id"])
        .groupBy("session_id")
        .agg(F.min("customer_id").alias("anchor"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = lookup_join(session_customers, anchors, ["session_id"], "inner").select(
        "customer_id", "anchor"
    )
    non_root_members = connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = non_root_members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = (
        session_customers.select("customer_id")
        .distinct()
        .join(non_root_members, "customer_id", "left")
    )
    members = members.withColumn("cluster_id", coalesce("cluster_id", "customer_id"))
    return lookup_join(members, cluster_sizes, ["cluster_id"]).fillna(
        1, ["cluster_size"]
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer and guest ids that are linked by shared sessions, directly or transitively."""
    return build_identity_clusters(read_exported_events(spark, data_dir))
