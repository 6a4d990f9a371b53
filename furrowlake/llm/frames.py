"""DataFrame helpers shared by several operators. To handle skew, none needs all rows of a key in a single task."""

from collections.abc import Callable, Iterable, Sequence
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from furrowlake.functions.columns import column
from furrowlake.operators.joins import lookup_join
from furrowlake.session import configured
from furrowlake.storage.folders import ScratchFolder, escape_glob

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_GROUP_TASKS = 100_000
_MATERIALIZATION_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each Arrow batch are held off-heap during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}

# Tables materialized by this thread during the innermost run_materialized_steps call, oldest first.
_intermediate_tables: ContextVar[list[ScratchFolder]] = ContextVar("relay_tables")


def extract_words(text: str | Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(column(text), lit("")), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside higher-order functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared scratch folder and clean up the upstream shuffle files.

    Like a checkpoint, the result survives executor loss. It is also compressed, supports column pruning,
    and has a known size, so Spark broadcasts it in a join if and only if it is small.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(rows.sparkSession)
    with configured(spark, _MATERIALIZATION_CONF):
        rows.write.parquet(folder.path, compression="zstd")
    _intermediate_tables.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder.path))


def run_materialized_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` to ``rows`` in order, materializing each result as the input to the next step.

    After each write, the previous result and the current step's intermediate tables are deleted, so scratch usage
    does not grow with the number of steps. Steps must not retain DataFrames for later use. The input is not deleted.
    """
    tables: list[ScratchFolder] = []
    token = _intermediate_tables.set(tables)
    try:
        for step in steps:
            rows = stored(step(rows))
            while len(tables) > 1:
                tables.pop(0).discard()
    finally:
        _intermediate_tables.reset(token)
    _intermediate_tables.get([]).extend(tables)
    return rows


def pack_row_struct(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``working_cols`` alongside it, avoiding name collisions."""
    row = struct(*map(column, rows.columns))
    return rows.select(
        row.alias("row"), *(value.alias(name) for name, value in working_cols.items())
    )


def unpack_row_struct(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, which replace any fields of the same name."""
    field_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in field_names), *extra_cols
    )


def by_number(rows: DataFrame, number: str, groups: int) -> GroupedData:
    """Group by an integer ID less than ``groups``, with one task per group. Hash partitioning would be uneven."""
    return rows.repartitionById(min(groups, _MAX_GROUP_TASKS), number).groupBy(number)


class RunningSum:
    """Exclusive prefix sum of ``amount`` per key, ordered by the 64-bit hash ``draw``. Null is a valid key.

    The high ``slice_bits`` bits of the hash split each key into evenly sized slices. The first pass over ``rows``
    materializes the slice totals. The second computes prefix sums within each slice and adds the earlier totals.
    """

    def __init__(
        self, rows: DataFrame, amount: Column, *, key: str, draw: str, slice_bits: int
    ):
        # A non-null key lets the window and the join partition by the same two columns and share one shuffle.
        group_key = coalesce(concat(lit("="), col(key).cast("string")), lit(""))
        self._rows = rows.withColumns(
            {"group": group_key, "slice": shiftright(draw, 64 - slice_bits)}
        )
        self._key = key
        self._amount = amount
        self._draw = draw
        self._slices = stored(
            self._rows.groupBy(key, "group", "slice").agg(F.sum(amount).alias("total"))
        )

    def totals(self) -> DataFrame:
        """Return the total amount for each key."""
        return self._slices.groupBy(self._key).agg(F.sum("total"))

    def added(self, output_col: str, ties: Sequence[str]) -> DataFrame:
        """Add the prefix sum as ``output_col``. The ``ties`` columns break ties between rows with the same hash."""

        def sum_preceding(
            value: Column, partition_cols: Sequence[str], *order_cols: str
        ) -> Column:
            window = (
                Window.partitionBy(*partition_cols)
                .orderBy(*order_cols)
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            return F.sum(value).over(window) - value

        keys = ["group", "slice"]
        offsets = self._slices.select(
            *keys, sum_preceding(col("total"), ["group"], "slice").alias("slice_start")
        )
        return (
            self._rows.withColumn(
                output_col, sum_preceding(self._amount, keys, self._draw, *ties)
            )
            .join(offsets, keys, "left")
            .withColumn(output_col, col(output_col) + col("slice_start"))
            .drop(*keys, "slice_start")
        )


def assign_tiles(
    rows: DataFrame, key: str, *, side: str, draw: Column, weight: Column, limit: int
) -> DataFrame:
    """Add a ``tile`` salt so that any two rows with the same key and opposite boolean ``side`` share exactly one tile.

    A side whose total weight exceeds ``limit`` is split into blocks by the hash ``draw``, and each row is replicated
    once per block of the other side. Keys within the limit use a single tile.
    """

    def count_blocks(condition: Column) -> Column:
        return greatest(ceil(F.sum(when(condition, weight)) / limit), lit(1))

    grids = rows.groupBy(key).agg(
        count_blocks(col(side)).alias("high"), count_blocks(~col(side)).alias("wide")
    )
    height = coalesce("high", lit(1))
    width = coalesce("wide", lit(1))
    row_tiles = sequence(
        pmod(draw, height) * width, pmod(draw, height) * width + width - 1
    )
    column_tiles = sequence(pmod(draw, width), height * width - 1, width)
    return (
        lookup_join(rows, stored(grids.filter("high * wide > 1")), [key])
        .withColumn("tile", explode(when(col(side), row_tiles).otherwise(column_tiles)))
        .drop("high", "wide")
    )
