"""Detect license notices anywhere in a text, ignoring case, punctuation, comment markers and line breaks.

MinHash LSH retrieves candidate notices, which are verified by exact containment: the fraction of a notice's shingles
found in one span of the text. The notices are serialized with the tasks, so a scan is a single pass with no shuffle.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    get,
    lit,
    sort_array,
)

from furrowlake.llm.arrays import (
    as_bytes,
    bounds,
    map_texts,
    hash_shingles,
    split_words,
)
from furrowlake.llm.license_notices import COMMON_LICENSES, USAGES, License
from furrowlake.llm.window_minhash import WindowLshIndex, required_shingles

# Small enough for a chunk's MinHash values to fit in the CPU cache.
_CHUNK_BYTES = 128 << 10

_ASCII_NORMALIZATION_TABLE = b"".join(
    bytes([code]).lower() if chr(code).isalnum() else b" " for code in range(128)
)
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    _ASCII_NORMALIZATION_TABLE + bytes(range(128, 256)), np.uint8
)
_MATCHES_DDL = "array<struct<start: long, stop: long, license: string, usage: string, containment: double>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "license": pa.string(),
        "usage": pa.string(),
        "containment": pa.float64(),
    }
)


class Match(NamedTuple):
    """A notice match spanning word offsets ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: int
    stop: int
    license: str
    usage: str
    containment: float


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z, replace ASCII, Latin-1 and typographic punctuation with spaces, then apply ``split_words``."""
    codes = _BYTE_NORMALIZATION_TABLE[
        np.frombuffer(b"".join([*as_bytes(texts), b"  "]), np.uint8)
    ]
    # In UTF-8, U+0080 to U+00BF are two bytes starting with C2; U+2000 to U+203F are three bytes starting with E2 80.
    latin = np.flatnonzero(codes == 0xC2)
    typographic = np.flatnonzero((codes[:-1] == 0xE2) & (codes[1:] == 0x80))
    codes[latin[:, None] + np.arange(2)] = codes[
        typographic[:, None] + np.arange(3)
    ] = ord(" ")
    buffers = [
        None,
        pa.py_buffer(bounds(pc.binary_length(texts).to_numpy())),
        pa.py_buffer(codes),
    ]
    return split_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))


@dataclass(frozen=True)
class _Notice:
    license: License
    width: int
    hashes: np.ndarray
    shingles: frozenset[tuple[bytes, ...]]

    @classmethod
    def of(cls, license: License, text: str, shingle_words: int) -> "_Notice":
        words, counts = split_normalized_words(pa.array([text]))
        if not len(words):
            raise ValueError(f"A notice of {license.name} has no words.")
        width = min(shingle_words, len(words))
        word_bytes = as_bytes(words)
        hashes, _ = hash_shingles(words, counts, width)
        return cls(
            license,
            width,
            hashes,
            frozenset(tuple(word_bytes[i : i + width]) for i in range(len(hashes))),
        )


class _ShingleHits:
    """The positions in one text where a notice's shingles occur."""

    def __init__(
        self, notice: _Notice, containment: float, words: pa.Array, hashes: np.ndarray
    ):
        word_bytes = as_bytes(words)
        starts = np.flatnonzero(np.isin(hashes, notice.hashes)).tolist()
        candidates = (
            (pos, tuple(word_bytes[pos : pos + notice.width])) for pos in starts
        )
        self._hits = [
            (pos, shingle) for pos, shingle in candidates if shingle in notice.shingles
        ]
        self._notice = notice
        self._needed = required_shingles(len(notice.shingles), containment)
        self.notice_words = len(notice.hashes) + notice.width - 1

    def stretches(self) -> Iterator[Match]:
        """Yield the highest-containment span ending at each hit, if it meets the threshold.

        Spans are limited to the length of the notice.
        """
        return self._stretches(self._hits)

    def remainder(self, match: Match, start: int) -> Match | None:
        """Trim a match to begin at or after word ``start``. Return None if it no longer meets the threshold."""
        first = bisect_left(self._hits, start, key=itemgetter(0))
        last = bisect_right(
            self._hits, match.stop - self._notice.width, key=itemgetter(0)
        )
        return next(
            (
                span
                for span in self._stretches(self._hits[first:last])
                if span.stop == match.stop
            ),
            None,
        )

    def _stretches(self, hits: list[tuple[int, tuple[bytes, ...]]]) -> Iterator[Match]:
        notice = self._notice
        window_counts = Counter()
        left = 0
        for pos, shingle in hits:
            window_counts[shingle] += 1
            # Shrink the sliding window while its leftmost shingle is duplicated or the window is too long.
            while window_counts[left_shingle := hits[left][1]] > 1 or hits[left][
                0
            ] <= pos - len(notice.hashes):
                window_counts[left_shingle] -= 1
                if not window_counts[left_shingle]:
                    del window_counts[left_shingle]
                left += 1
            if len(window_counts) >= self._needed:
                containment = len(window_counts) / len(notice.shingles)
                yield Match(
                    hits[left][0],
                    pos + notice.width,
                    notice.license.name,
                    notice.license.usage,
                    containment,
                )


class LicenseScanner:
    """Finds text spans that contain at least the fraction ``containment`` of a notice's distinct shingles.

    A notice shorter than ``shingle_words`` is treated as a single shingle. LSH uses bands of ``band_rows`` MinHash
    values, with recall of at least ``probability`` at the threshold and higher recall above it. Spans below the
    threshold are never reported.
    """

    def __init__(
        self,
        licenses: Sequence[License] = COMMON_LICENSES,
        *,
        shingle_words: int = 5,
        containment: float = 0.8,
        probability: float = 0.999,
        band_rows: int = 2,
        seed: int = 0,
    ):
        if not (
            0 < containment <= 1
            and 0 < probability < 1
            and shingle_words >= 1
            and band_rows >= 1
        ):
            raise ValueError(
                "containment and probability must be shares, and shingle_words and band_rows at least 1"
            )
        self._containment = containment
        self._notices: dict[int, list[_Notice]] = defaultdict(list)
        for notice in (
            _Notice.of(license, text, shingle_words)
            for license in licenses
            for text in license.notices
        ):
            self._notices[notice.width].append(notice)
        self._bands = {
            width: WindowLshIndex(
                [notice.hashes for notice in notices],
                containment,
                probability,
                band_rows,
                seed,
            )
            for width, notices in self._notices.items()
        }

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return all notice matches in each text, ordered by position. Where matches overlap, keep only the best."""
        words, counts = split_normalized_words(texts)
        encoded = words.dictionary_encode()
        word_offsets = bounds(counts)
        hits = [[] for _ in range(len(texts))]
        for width, lsh_index in self._bands.items():
            hashes, shingle_counts = hash_shingles(encoded, counts, width)
            offsets = bounds(shingle_counts)
            for i, notice_idx in lsh_index.candidates(hashes, shingle_counts):
                notice = self._notices[width][notice_idx]
                text_words = words[word_offsets[i] : word_offsets[i + 1]]
                hits[i].append(
                    _ShingleHits(
                        notice,
                        self._containment,
                        text_words,
                        hashes[offsets[i] : offsets[i + 1]],
                    )
                )
        return pa.array(map(_resolve_overlaps, hits), pa.list_(_MATCH_ARROW_TYPE))


def _resolve_overlaps(notices: list[_ShingleHits]) -> list[Match]:
    """Select non-overlapping matches by highest containment, then longest notice, then shortest span.

    Notices of related licenses differ by only a word or two, so several can match the same text. A candidate that
    overlaps a selected match is trimmed to the part after it and requeued if it still meets the threshold.
    """
    heap, selected = [], []

    def enqueue(match: Match, index: int) -> None:
        heappush(
            heap,
            (
                -match.containment,
                -notices[index].notice_words,
                match.stop - match.start,
                match,
                index,
            ),
        )

    for index, hits in enumerate(notices):
        for match in hits.stretches():
            enqueue(match, index)
    while heap:
        *_, match, index = heappop(heap)
        insert_pos = bisect_left(selected, match.stop, key=lambda span: span.start)
        if not insert_pos or selected[insert_pos - 1].stop <= match.start:
            selected.insert(insert_pos, match)
        elif remainder := notices[index].remainder(
            match, selected[insert_pos - 1].stop
        ):
            enqueue(remainder, index)
    return selected


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Scan each full ``text`` and add its ``matches``, sorted ``licenses`` and most restrictive ``usage``.

    Texts with no notice, including null and empty texts, get empty arrays and the usage ``unknown``. Texts are scanned
    independently, so identical texts get identical results. All rows and columns are preserved, except that the new
    columns replace any with the same names. Empty input produces an empty result.
    """
    matches = map_texts(
        "text", (scanner or LicenseScanner()).matches, _MATCHES_DDL, _CHUNK_BYTES
    )
    usages = array_intersect(lit(list(reversed(USAGES))), "matches.usage")
    return docs.withColumn("matches", matches).withColumns(
        {
            "licenses": sort_array(array_distinct("matches.license")),
            "usage": coalesce(get(usages, 0), lit("unknown")),
        }
    )
