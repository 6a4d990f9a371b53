"""Raw events partitioned by channel, so that single-channel reads benefit from partition pruning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from furrowlake.ingest.ingestor import Ingestor
from furrowlake.ingest.spec import FileSource, FlowSpec, Partition, Sink
from furrowlake.sources.exports import APP_EVENTS
from furrowlake.storage.lakehouse import Lakehouse

EVENTS_BY_CHANNEL = FlowSpec(
    FileSource("parquet", APP_EVENTS.pattern, schema=APP_EVENTS.schema),
    Sink("events_by_channel", partition=Partition("column", "channel")),
)


def partition_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event export into an external table partitioned by channel, and return counts per partition.

    Each task writes the channels in its own input, so the largest channel is never shuffled to a single task. Null and
    empty channels share a partition and are read back as null.
    """
    ingestor = Ingestor.into(Lakehouse.scratch(spark), landing=data_dir)
    ingestor.run(EVENTS_BY_CHANNEL)
    by_channel = ingestor.read(EVENTS_BY_CHANNEL.sink.name).groupBy("channel")
    return by_channel.agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("distinct_events"),
    )


CHANNEL_PARTITIONS_SQL = """
SELECT nullif(channel, '') AS channel, count(*) AS row_count, count(DISTINCT event_id) AS distinct_events
FROM app_events GROUP BY ALL
"""
