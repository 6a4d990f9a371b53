"""Audit each topic partition for missing offsets, null payloads and duplicate messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from furrowlake.operators.ordered import SkewAwareWindow, lag_value
from furrowlake.sources.brokers import create_archive_broker

_TOPIC_PARTITION_COLUMNS = ["topic", "partition"]


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Return offset and payload metrics per topic partition. ``resent`` counts duplicates by key and payload."""
    offsets = messages.select(*_TOPIC_PARTITION_COLUMNS, "offset")
    gap = zeroifnull(col("offset") - col("offset_before") - 1)
    offset_stats = (
        SkewAwareWindow(offsets, _TOPIC_PARTITION_COLUMNS, ["offset"])
        .scan(offsets, offset_before=lag_value("offset"))
        .groupBy(*_TOPIC_PARTITION_COLUMNS)
        .agg(
            count("*").alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            count_if(gap > 0).alias("gaps"),
            F.sum(gap).alias("missing_offsets"),
            F.max(gap).alias("largest_gap"),
        )
    )
    # Compare hashes to avoid shuffling the full payloads.
    dedup_key = when(col("value").isNotNull(), struct("key", unhex(sha2("value", 256))))
    payload_stats = messages.groupBy(*_TOPIC_PARTITION_COLUMNS).agg(
        count_if(isnull("value")).alias("null_payloads"),
        (count("value") - count_distinct(dedup_key)).alias("resent"),
    )
    return offset_stats.join(payload_stats, _TOPIC_PARTITION_COLUMNS)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets, null payloads and duplicate messages in each partition of the message archive."""
    return compute_partition_health(
        create_archive_broker(spark, data_dir).read()
    ).withColumnRenamed("partition", "msg_partition")


PARTITION_HEALTH_SQL = """
WITH marked AS (
    SELECT *,
           coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - 1, 0)
               AS gap,
           row_number() OVER (PARTITION BY topic, msg_partition, msg_key, msg_value ORDER BY msg_offset) AS sending
    FROM topic_messages
)
SELECT topic, msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap,
       count(*) - count(msg_value) AS null_payloads, count(msg_value) FILTER (sending > 1) AS resent
FROM marked GROUP BY ALL
"""
