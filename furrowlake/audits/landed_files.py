"""Reconcile landed files with bronze lineage to find files that no flow has ingested."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    isnull,
    lit,
    sort_array,
    when,
)

from furrowlake.ingest.ingestor import Ingestor
from furrowlake.sources.files import list_files


def compute_file_coverage(ingestor: Ingestor, flows: Sequence[str]) -> DataFrame:
    """Return the ``status`` of each non-empty file that has landed or was ingested by one of the file ``flows``.

    ``stored``: a table contains rows from the file. ``unread``: no table does, so the file matches no pattern, is
    pending or has no records. ``changed``: its size has changed since ingestion, and flows never re-read a file.
    ``removed``: it was ingested and is no longer in the landing directory. Only the file listing and lineage columns
    are read, never the file contents.
    """
    landed_files = ingestor.with_source_file(
        list_files(ingestor.spark, ingestor.landing)
    )
    lineage_dfs = (
        ingestor.read(flow).select("source_file", "_file_size", lit(flow).alias("flow"))
        for flow in flows
    )
    ingested_files = (
        reduce(DataFrame.union, lineage_dfs)
        .groupBy("source_file")
        .agg(
            array_join(sort_array(collect_set("flow")), ",").alias("flows"),
            count("*").alias("stored_rows"),
            F.min("_file_size").alias("bytes_read"),
        )
    )
    status = (
        when(isnull("bytes_read"), "unread")
        .when(isnull("byte_length"), "removed")
        .when(col("byte_length") != col("bytes_read"), "changed")
        .otherwise("stored")
    )
    return (
        landed_files.select("source_file", col("_file_size").alias("byte_length"))
        .join(ingested_files, "source_file", "full")
        .select(
            "source_file", status.alias("status"), "byte_length", "flows", "stored_rows"
        )
        .fillna(0, ["stored_rows"])
    )
