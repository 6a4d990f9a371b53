"""Flat array representations of texts, words and shingles for vectorised document processing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from furrowlake.functions.columns import column

# Intermediate arrays take about 20 times the memory of the input text, so batches are processed in chunks.
CHUNK_BYTES = 2 << 20

# An odd number with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Release unused Arrow and NumPy memory to the OS. Reused workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with about ``chunk_bytes`` of ``text`` each, splitting only on row boundaries."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        chunk_starts = find_run_starts(bounds(sizes)[:-1] // chunk_bytes).tolist()
        yield from (
            batch[start:stop] for start, stop in pairwise([*chunk_starts, len(batch)])
        )
    release_memory()


def map_texts(
    text: str | Column,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to chunks of ``text`` in an Arrow UDF. Nulls are passed as empty strings."""

    @arrow_udf(return_type)
    def map_chunks(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            (pa.record_batch({"text": batch}) for batch in texts), chunk_bytes
        ):
            yield function(chunk["text"].fill_null(""))

    return map_chunks(column(text).cast("string"))


def bounds(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return run_indices, np.arange(len(run_indices)) - bounds(counts)[run_indices]


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def as_lists(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(bounds(counts), pa.int32()), values)


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Return each string as Python ``bytes``. Nothing is decoded, so invalid UTF-8 is tolerated."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return the flattened words, in order, and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten().cast(pa.string()), list_sizes(word_lists)


def hash_shingles(
    words: pa.Array, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ``width``-word shingle and the shingle count per text. Shingles never span texts."""
    encoded = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(encoded.dictionary)), np.uint64
    )
    word_hashes = word_hashes[encoded.indices.to_numpy()]
    hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    shingle_counts = np.maximum(word_counts - width + 1, 0)
    text_indices, positions = expand_run_lengths(shingle_counts)
    return hashes[bounds(word_counts)[text_indices] + positions], shingle_counts
