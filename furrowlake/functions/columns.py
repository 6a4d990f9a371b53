"""Column helpers, including safe quoting of identifiers that come from data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    get,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Return the top-level column ``name``, treating dots literally. A Column is returned unchanged."""
    return col(quoted(name)) if isinstance(name, str) else name


def nulls_last(*names: str) -> list[Column]:
    """Build sort keys that order the named columns with nulls last, for use in ``min(struct(...))``."""
    return [
        key
        for name in names
        for key in (column(name).isNull().alias(f"_no_{name}"), column(name))
    ]


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating ``value`` only once per row.

    Predicate pushdown inlines an expression into every filter that references it. A generator's output cannot be
    inlined, while filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(value)))


def count_at_most(sorted_array: Column, max_length: int, value: Column) -> Column:
    """Count elements <= ``value`` by binary search in an array of up to ``max_length`` elements. Return 0 for null."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(
        lit([1 << power for power in range(max_length.bit_length(), -1, -1)]),
        lit(0),
        advance,
    )


def collect_as_literal(df: DataFrame, agg_expr: Column) -> Column:
    """Eagerly compute an aggregate of ``df`` and return it as a literal that filters can use for file skipping."""
    agg_df = df.agg(agg_expr.alias("value"))
    data_type = agg_df.schema["value"].dataType
    if data_type == TimestampType():
        # Avoid Python's datetime, which converts through the local time zone and cannot represent years before 1.
        return timestamp_micros(collect_as_literal(df, unix_micros(agg_expr)))
    return lit(agg_df.first().value).cast(data_type)
