"""Add the ingestion timestamp and its derived partition column to bronze rows."""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format, lit, year

from furrowlake.functions.columns import quoted
from furrowlake.functions.times import utc_date
from furrowlake.ingest.spec import Partition
from furrowlake.storage.tables import BATCH

INGESTED_AT = "_ingested_at"

Clock = Callable[[], datetime]


def _deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str]
) -> list[str]:
    """Add a numeric suffix to reserved or duplicate names, ignoring case because table columns are case-insensitive."""
    used_names = {name.lower() for name in reserved}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def with_ingestion_time(
    df: DataFrame,
    ingested_at: datetime,
    partition: Partition | None = None,
    position: int = 0,
) -> DataFrame:
    """Insert ``_ingested_at`` at index ``position``, and add the partition column if it derives from that timestamp."""
    timestamp_col = lit(ingested_at)
    partition_cols = {}
    if partition and partition.type == "year":
        partition_cols = {partition.name: year(utc_date(timestamp_col))}
    elif partition and partition.type == "year_month":
        partition_cols = {
            partition.name: date_format(utc_date(timestamp_col), "yyyy-MM")
        }
    names = _deduplicate_column_names(
        df.columns, reserved=[INGESTED_AT, BATCH, *partition_cols]
    )
    before = map(quoted, names[:position])
    after = map(quoted, names[position:])
    return (
        df.toDF(*names)
        .select(*before, timestamp_col.alias(INGESTED_AT), *after)
        .withColumns(partition_cols)
    )
