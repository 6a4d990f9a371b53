"""Weighted rendezvous hashing: assign each record to the shard with the highest score for its key.

A score depends only on the key, the shard index and the shard weight. Adding a shard or increasing its weight
therefore moves records only into that shard, and retiring one moves only its own records. See Schindelhauer and
Schomaker, "Weighted Distributed Hash Tables" (2005).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import BinaryType, NumericType, StringType

from furrowlake.functions.columns import column
from furrowlake.llm.frames import RunningSum, pack_row_struct, let, unpack_row_struct

_FRACTION_BITS = 52


def _resolve_shard_weights(shards: int | Sequence[float]) -> list[float]:
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shards need finite weights that are not negative, and at least one above 0."
        )
    return weights


def _key_hash(key: str | Column) -> Column:
    """Hash the key as a string, so widening an integer key's type does not change shard assignments."""
    return xxhash64(column(key).cast("string"))


def shard_for_key(key: str | Column, shards: int | Sequence[float]) -> Column:
    """Return a key's 0-based shard index. ``shards`` is a number of equally weighted shards or one weight per shard.

    Shards receive keys in proportion to their weights, and a weight of 0 retires a shard. Null is a valid key.
    """

    def select_shard(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, shard), 64 - _FRACTION_BITS) + 0.5
            ) / 2**_FRACTION_BITS
            return struct((weight / -ln(uniform)).alias("bid"), shard.alias("shard"))

        return array_max(transform(lit(_resolve_shard_weights(shards)), score_shard))[
            "shard"
        ]

    return let(_key_hash(key), select_shard)


def assign_shards(
    records: DataFrame, key: str, shards: int | Sequence[float], slice_bits: int = 10
) -> DataFrame:
    """Add each record's ``shard`` and its ``slot`` within the shard, contiguous from 0 in pseudorandom key order.

    Records with the same key, including null, share a shard and get distinct slots, ordered by a hash of their string,
    binary and numeric columns. The two columns overwrite input columns of the same name, and all others pass through.
    Empty input gives empty output. Slots are computed in parallel over ``2 ** slice_bits`` slices per shard.
    """
    hashable_fields = (
        f
        for f in records.schema
        if isinstance(f.dataType, BinaryType | NumericType | StringType)
    )
    tiebreak_cols = [column(field.name) for field in hashable_fields]
    sharded = pack_row_struct(
        records,
        shard=shard_for_key(key, shards),
        draw=_key_hash(key),
        tie=xxhash64(_key_hash(key), *tiebreak_cols),
    )
    running_count = RunningSum(
        sharded, lit(1), key="shard", draw="draw", slice_bits=slice_bits
    )
    return unpack_row_struct(running_count.added("slot", ties=["tie"]), "shard", "slot")


def write_shards(
    records: DataFrame, key: str, shards: int | Sequence[float], path: str
) -> None:
    """Write records as Parquet to the new directory ``path``, partitioned by shard. Large shards span several files."""
    sharded = records.withColumn("shard", shard_for_key(key, shards))
    sharded.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")
