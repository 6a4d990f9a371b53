"""Filter a large table by key with a broadcast Bloom filter, without shuffling the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of bitmap rows. Each holds two or three numbers, which caps the broadcast at about 96 MB.
BITMAP_WORDS = 1 << 21

SINCE = "_since"


class KeySieve:
    """A single-hash Bloom filter over the keys in ``df`` that can be applied to any DataFrame.

    Keys are hashed into a bitmap, so collisions cause false positives. A false positive matches all rows of its key
    in every DataFrame, so it adds work but never changes a result. Ten million keys give a 7% false positive rate.
    Null is a valid key, and the key columns must have the same types in all DataFrames.

    If a ``position`` column is given, matching rows get a ``SINCE`` column: the key's minimum position in ``df``, or
    an earlier one if another key from ``df`` hashes to the same bitmap word.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        words: int = BITMAP_WORDS,
        position: str | None = None,
    ):
        bit_index = pmod(xxhash64(*keys), words * 64)
        word_index = shiftright(bit_index, 6)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
        )
        position_aggs = [F.min(position).alias(SINCE)] if position else []
        self._bitmap = broadcast(
            df.groupBy(word_index.alias("_word")).agg(
                bit_or(bit_mask).alias("_bits"), *position_aggs
            )
        )
        # Prefer a semi join: Spark would push a later semi or anti join below an inner join, shuffling all rows.
        self._join_type = "inner" if position else "left_semi"
        self._is_marked = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(bit_mask) != 0
        )

    def caught(self, df: DataFrame) -> DataFrame:
        """Return rows whose key matches the Bloom filter, including false positives."""
        return df.join(self._bitmap, self._is_marked, self._join_type).drop(
            "_word", "_bits"
        )

    def missed(self, df: DataFrame) -> DataFrame:
        """Return rows whose key does not match the Bloom filter, the exact complement of ``caught``."""
        return df.join(self._bitmap, self._is_marked, "left_anti")
