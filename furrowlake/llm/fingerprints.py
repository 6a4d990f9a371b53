"""Short fingerprints of texts from which their Jaccard similarity can be estimated, in built-in functions only.

This is one-permutation MinHash (Li, Owen and Zhang, 2012) with the optimal densification of Shrivastava (2017),
stored as b-bit values (Li and König, 2010). A fingerprint depends on its text alone, so nothing is shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from furrowlake.functions.columns import column
from furrowlake.llm.frames import let, extract_words

# An empty bin looks up this many donors one by one. If all are empty, few bins are filled, and it goes through those.
_DIRECT_PROBES = 8


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Fingerprints of ``bins`` values of ``bits`` bits each, over shingles of ``shingle_words`` words.

    A text with fewer words is a single shingle. Null, empty and blank texts are the shingle of no words, so they equal
    one another and resemble nothing else. Texts with the same set of shingles have the same fingerprint.
    """

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two, with at most 32 bits each and at least 64 in all"
            )
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be at least 1")

    def fingerprint(self, text: str | Column) -> Column:
        """The fingerprint of a text, packed into an array of 64-bit numbers."""
        minima = let(
            extract_words(text),
            lambda words: self._bin_minima(self._shingle_hashes(words)),
        )
        return let(let(minima, self._densified), self._packed)

    def similarity(self, left: str | Column, right: str | Column) -> Column:
        """The Jaccard similarity, from 0 to 1, that two fingerprints suggest; null if one is null.

        Unequal values agree in their low bits once in ``2 ** bits`` times, and that share is taken out.
        """
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        lowest_bits = int(np.uint64(lowest_bits).astype(np.int64))

        def unequal_values(one: Column, other: Column) -> Column:
            difference = one.bitwiseXOR(other)
            for step in range(self.bits.bit_length() - 1):
                difference = difference.bitwiseOR(
                    shiftrightunsigned(difference, 1 << step)
                )
            return bit_count(difference.bitwiseAND(lowest_bits))

        unequal = aggregate(
            zip_with(column(left), column(right), unequal_values),
            lit(0),
            lambda a, b: a + b,
        )
        return let(
            1 - unequal / (self.bins * (1 - 2.0**-self.bits)),
            lambda it: when(it < 0, 0.0).otherwise(it),
        )

    def _shingle_hashes(self, words: Column) -> Column:
        def shingle_hash(start: Column) -> Column:
            return xxhash64(
                lit(self.seed),
                *(get(words, start + offset) for offset in range(self.shingle_words))
            )

        return transform(
            sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0))),
            shingle_hash,
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """The least hash in each bin, or null. The top bits of a hash name its bin.

        Each bin's greatest possible hash is sorted in with the real ones. It comes first only if the bin is empty.
        """
        shift = 65 - self.bins.bit_length()
        ones = (1 << shift) - 1
        ceilings = lit(
            np.array(
                [top << shift | ones for top in range(-self.bins // 2, self.bins // 2)],
                np.int64,
            )
        )

        def firsts(ordered: Column) -> Column:
            def opens_bin(value: Column, place: Column) -> Column:
                return (place == 0) | (
                    shiftright(value.bitwiseXOR(get(ordered, place - 1)), shift) != 0
                )

            return F.filter(ordered, opens_bin)

        least = let(sort_array(concat(hashes, ceilings)), firsts)
        return transform(
            least, lambda value: when(value.bitwiseAND(ones) != ones, value)
        )

    def _densified(self, minima: Column) -> Column:
        """Give each empty bin the value of the first filled bin in a random order that is its own.

        A borrowed value is hashed with its new bin, so that its copies do not all agree by one accident of low bits.
        """

        def priority(taker: Column, donor: Column) -> Column:
            return struct(
                xxhash64(lit(self.seed), taker, donor).alias("draw"),
                donor.alias("donor"),
            )

        every_bin = sequence(lit(0), lit(self.bins - 1))

        def fill(filled: Column) -> Column:
            def value_of(own: Column, taker: Column) -> Column:
                probes = (
                    xxhash64(lit(self.seed), taker, lit(-1 - attempt))
                    for attempt in range(_DIRECT_PROBES)
                )
                probed = [
                    get(minima, probe.bitwiseAND(self.bins - 1).cast("int"))
                    for probe in probes
                ]
                first_filled = array_min(
                    transform(filled, lambda donor: priority(taker, donor))
                )["donor"]
                return coalesce(
                    own, xxhash64(coalesce(*probed, get(minima, first_filled)), taker)
                )

            return transform(minima, value_of)

        return let(
            F.filter(every_bin, lambda donor: get(minima, donor).isNotNull()), fill
        )

    def _packed(self, values: Column) -> Column:
        per_number = 64 // self.bits

        def shift_in(number: Column, value: Column) -> Column:
            return shiftleft(number, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        starts = sequence(lit(1), lit(self.bins), lit(per_number))
        zero = lit(0).cast("long")
        return transform(
            starts,
            lambda start: aggregate(F.slice(values, start, per_number), zero, shift_in),
        )


def fingerprint_documents(
    docs: DataFrame, scheme: OnePermutationMinHash = OnePermutationMinHash()
) -> DataFrame:
    """Add the ``fingerprint`` of each row's whole ``text``, however long, replacing a column of that name.

    A null text is an empty one. All other columns and all rows stay, repeated ones too, and no documents give no rows.
    """
    return docs.withColumn("fingerprint", scheme.fingerprint("text"))
