"""Single-pass profiling of raw string columns. Only fixed-size sketches are shuffled, never the values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    trim,
    when,
    xxhash64,
)

from furrowlake.functions.columns import column
from furrowlake.silver.events import EVENT_FIELDS
from furrowlake.sources.exports import APP_EVENTS

# A frequent-items sketch of this size has a per-value count error below 0.04% of the total row count.
_MAX_ITEMS_TRACKED = 10_000
# A distinct count from a theta sketch of this size has a standard error of 0.8%.
_LOG2_SKETCH_ENTRIES = 14


def profile_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return exact row, null and blank counts, maximum length and an approximate distinct count for each column."""

    def build_profile(name: str) -> Column:
        value = column(name)
        # Hash the values first, because the sketch ignores empty strings.
        sketch = theta_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _LOG2_SKETCH_ENTRIES
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(trim(value) == "").alias("blank_count"),
            F.max(length(value)).alias("max_length"),
            theta_sketch_estimate(sketch).alias("approx_distinct"),
        )

    return df.agg(array(*map(build_profile, column_names)).alias("profiles")).select(
        inline("profiles")
    )


def find_frequent_values(
    df: DataFrame, column_names: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return each column's non-null values found in at least a ``min_support`` fraction of rows, with estimated counts.

    The threshold is lowered to 75% of ``min_support`` so that estimation error cannot cause false negatives.
    """
    threshold = 0.75 * min_support

    def build_top_k(name: str) -> Column:
        top_k = call_function(
            "approx_top_k",
            column(name),
            lit(int(1 / threshold) + 1),
            lit(_MAX_ITEMS_TRACKED),
        )
        return struct(lit(name).alias("column_name"), top_k.alias("top"))

    return (
        df.agg(
            count("*").alias("total"),
            array(*map(build_top_k, column_names)).alias("leaders"),
        )
        .select("total", inline("leaders"))
        .select("total", "column_name", inline("top").alias("key_value", "approx_rows"))
        .filter(
            col("key_value").isNotNull()
            & (col("approx_rows") >= threshold * col("total"))
        )
        .drop("total")
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and blanks, and estimate distinct values, for each field of the raw events."""
    return profile_columns(APP_EVENTS.read(spark, data_dir), EVENT_FIELDS)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot customer, session and product keys in the raw events to detect shared accounts, crawlers and skew."""
    return find_frequent_values(
        APP_EVENTS.read(spark, data_dir), ("customer_id", "session_id", "product_id")
    )
