"""Exact ranks and medians without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from furrowlake.operators.joins import lookup_join
from furrowlake.operators.ordered import SkewAwareWindow, sum_before


def compute_value_ranks(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the ``lower``, ``equal`` and ``total`` row counts for each distinct non-null ``value`` in each group."""
    counts_df = (
        df.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(count("*").alias("equal"))
    )
    totals_df = counts_df.groupBy(*keys).agg(F.sum("equal").alias("total"))
    return lookup_join(
        SkewAwareWindow(counts_df, keys, [value]).scan(
            counts_df, lower=sum_before("equal")
        ),
        totals_df,
        keys,
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact ``median`` of each group, averaging the two middle values when the count is even."""
    lower = col("lower")
    equal = col("equal")
    total = col("total")
    middle_df = compute_value_ranks(df, keys, value).filter(
        (2 * lower <= total) & (total <= 2 * (lower + equal))
    )
    return middle_df.groupBy(*keys).agg(avg(value).alias("median"))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked in ``place``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
