"""Find which of a small set of templates a text may contain, using MinHash LSH over overlapping shingle windows.

A full text has low similarity to a short template, but a window around the template has high similarity. Texts are
split into blocks of 1, 2, 4, ... shingles, and windows of up to three blocks start at every block. Each template is
compared with the smallest windows guaranteed to cover any span of its length. This gives a lower bound on their
similarity, which determines how many bands the template needs.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from furrowlake.llm.arrays import HASH_MULTIPLIER, expand_run_lengths

_MAX_BLOCKS = 3
_BANDS_PER_BATCH = 16
_FILTER_BITS = 17


def window_shape(num_shingles: int) -> tuple[int, int]:
    """Return the smallest ``(level, blocks)``, with block size ``2 ** level``, that covers any span of this length."""
    level = max(num_shingles - 2, 1).bit_length() - 1
    return level, math.ceil((num_shingles - 1) / 2**level) + 1


def required_bands(similarity: float, rows_per_band: int, probability: float) -> int:
    """Return the number of bands needed for sets of this Jaccard similarity to collide with at least ``probability``."""
    return (
        1
        if similarity >= 1
        else math.ceil(
            math.log1p(-probability) / math.log1p(-(similarity**rows_per_band))
        )
    )


def required_shingles(num_distinct: int, containment: float) -> int:
    return math.ceil(round(containment * num_distinct, 9))


def _high_32_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


class WindowLshIndex:
    """An LSH band index over ``templates``, each given as an array of shingle hashes.

    A span of text that is no longer than a template and contains at least the fraction ``containment`` of its distinct
    shingles retrieves that template with at least the given ``probability``.
    """

    def __init__(
        self,
        templates: Sequence[np.ndarray],
        containment: float,
        probability: float,
        rows_per_band: int,
        seed: int,
    ):
        self._band_rows = rows_per_band
        self._bands: dict[tuple[int, int], int] = defaultdict(int)
        for template in templates:
            (level, blocks), num_distinct = window_shape(len(template)), len(
                np.unique(template)
            )
            min_overlap = required_shingles(num_distinct, containment)
            min_similarity = min_overlap / (
                blocks * 2**level + num_distinct - min_overlap
            )
            num_bands = required_bands(min_similarity, rows_per_band, probability)
            self._bands[level, blocks] = max(self._bands[level, blocks], num_bands)
        # Shingle hashes are already random, so multiplying by an odd number is enough to permute them.
        num_permutations = max(self._bands.values()) * rows_per_band
        self._factors = (
            np.random.default_rng(seed).integers(
                2**32, size=num_permutations, dtype=np.uint32
            )
            | 1
        )
        self._templates: dict[int, list[int]] = defaultdict(list)
        for template_id, template in enumerate(templates):
            signature = (_high_32_bits(template)[:, None] * self._factors).min(
                axis=0, keepdims=True
            )
            for key in self._band_keys(
                signature, self._bands[window_shape(len(template))]
            )[0].tolist():
                self._templates[key].append(template_id)
        self._keys = np.array(sorted(self._templates), np.uint64)
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._keys >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (text, template) index pairs that share a band, given shingle hashes and their count per text."""
        levels = []
        for _ in range(max(self._bands)[0] + 1):
            rows, pos = expand_run_lengths(counts)
            levels.append(
                (
                    rows,
                    np.arange(len(rows)) + (pos + 1 < counts[rows]),
                    np.flatnonzero(pos % 2 == 0),
                )
            )
            counts = (counts + 1) // 2
        pairs = set()
        for first_band in range(0, max(self._bands.values()), _BANDS_PER_BATCH):
            for rows, keys in self._window_keys(
                _high_32_bits(hashes), levels, first_band
            ):
                probe_indices = np.flatnonzero(
                    self._filter.take(
                        (keys >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
                    )
                )
                probe_keys = keys.take(probe_indices)
                is_match = (
                    self._keys.take(
                        np.searchsorted(self._keys, probe_keys), mode="clip"
                    )
                    == probe_keys
                )
                hits = set(
                    zip(
                        rows[probe_indices[is_match] // keys.shape[1]].tolist(),
                        probe_keys[is_match].tolist(),
                        strict=True,
                    )
                )
                pairs.update(
                    (row, template_id)
                    for row, key in hits
                    for template_id in self._templates[key]
                )
        return pairs

    def _window_keys(
        self, hashes: np.ndarray, levels: list, first_band: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text indices and a batch of band keys per window shape. Each level's signatures merge into the next."""
        remaining_bands = {
            shape: bands - first_band
            for shape, bands in self._bands.items()
            if bands > first_band
        }
        signatures = (
            hashes[:, None]
            * self._factors[first_band * self._band_rows :][
                : _BANDS_PER_BATCH * self._band_rows
            ]
        )
        for level, (rows, next_block, even_blocks) in enumerate(
            levels[: max(remaining_bands)[0] + 1]
        ):
            window_signatures = signatures
            for blocks in range(
                1,
                max(
                    (blocks for lvl, blocks in remaining_bands if lvl == level),
                    default=0,
                )
                + 1,
            ):
                if blocks > 1:
                    window_signatures = np.minimum(
                        signatures, window_signatures.take(next_block, axis=0)
                    )
                if (level, blocks) in remaining_bands:
                    yield rows, self._band_keys(
                        window_signatures, remaining_bands[level, blocks]
                    )
            signatures = np.minimum(
                signatures.take(even_blocks, axis=0),
                signatures.take(next_block[even_blocks], axis=0),
            )

    def _band_keys(self, signatures: np.ndarray, num_bands: int) -> np.ndarray:
        band_values = signatures[:, : num_bands * self._band_rows]
        keys = band_values[:, :: self._band_rows] * HASH_MULTIPLIER
        for row in range(1, self._band_rows):
            keys += band_values[:, row :: self._band_rows]
            keys *= HASH_MULTIPLIER
        return keys
