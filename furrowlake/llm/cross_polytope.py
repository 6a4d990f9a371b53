"""Cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each hash function applies a pseudo-random rotation to a unit vector and returns the nearest signed axis. A bucket ID
concatenates several hashes. The last hash may use fewer dimensions, so the bucket count can be any power of two.
"""

import numpy as np

_ROTATION_ROUNDS = 3

# Maximum number of array elements held in memory at once while selecting probes.
_MAX_BATCH_ELEMENTS = 1 << 21


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    width, result = len(columns), columns.copy()
    for stride in 2 ** np.arange(width.bit_length() - 1):
        upper, lower = result.reshape(width // (2 * stride), 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
    return result / width**0.5


def _best(
    scores: np.ndarray, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` scores of each row in descending order, along with their labels."""
    order = (
        scores.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-scores, axis=1, kind="stable")[:, :k]
    )
    return np.take_along_axis(scores, order, 1), np.take_along_axis(labels, order, 1)


class CrossPolytopeTables:
    """A set of ``tables`` LSH tables with ``2 ** bits`` buckets each. Bucket IDs are unique across tables."""

    def __init__(self, dimensions: int, tables: int, bits: int, seed: int):
        self.dimensions = dimensions
        self.tables = tables
        self.buckets = 1 << bits
        self._width = 1 << (dimensions - 1).bit_length()
        num_full_hashes, extra_bits = divmod(bits, self._width.bit_length())
        self._axes = [self._width] * num_full_hashes + (
            [1 << extra_bits - 1] if extra_bits else []
        )
        shape = (tables, len(self._axes), _ROTATION_ROUNDS, self._width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` buckets per table most likely to contain each vector's neighbours.

        The first probe is the vector's own bucket.
        """
        batch_size = max(
            1,
            _MAX_BATCH_ELEMENTS
            // max(num_probes * min(num_probes, 2 * self._width), 16 * self._width),
        )
        bucket_ids = np.empty((len(vectors), self.tables, num_probes), np.int64)
        for start in range(0, len(vectors), batch_size):
            batch = vectors[start : start + batch_size]
            batch = batch / np.abs(batch).max(axis=1, keepdims=True)
            unit_vectors = np.zeros((self._width, len(batch)), np.float32)
            unit_vectors[: self.dimensions] = batch.T / np.linalg.norm(batch, axis=1)
            for table in range(self.tables):
                bucket_ids[start : start + batch_size, table] = self._probe_table(
                    unit_vectors, table, num_probes
                )
        return bucket_ids

    def _probe_table(self, unit_vectors: np.ndarray, table: int, k: int) -> np.ndarray:
        """Return the top ``k`` buckets, each scored by summing the rotated coordinates along its signed axes."""
        n = unit_vectors.shape[1]
        scores = np.zeros((n, 1), np.float32)
        buckets = np.full((n, 1), table)
        for signs, axes in zip(self._signs[table], self._axes, strict=True):
            rotated = unit_vectors
            for sign_flips in signs:
                rotated = hadamard(rotated * sign_flips)
            coords, vertices = _best(
                np.hstack([rotated[:axes].T, -rotated[:axes].T]),
                np.arange(2 * axes)[None],
                k,
            )
            sums = (scores[:, :, None] + coords[:, None]).reshape(n, -1)
            scores, buckets = _best(
                sums,
                (buckets[:, :, None] * 2 * axes + vertices[:, None]).reshape(n, -1),
                k,
            )
        return buckets
