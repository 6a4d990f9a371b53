"""Substring deduplication: remove passages that repeat an earlier document, using suffix automata.

Matching every document against an automaton for every shard of the corpus would take quadratic time. Hashes are
therefore used to find candidates, and the automata, which compare the actual words, determine what is removed.

1. Find candidates. Hash each window of words and link it to an earlier document that has a window with the same hash.
2. Shard. Partition the linked source passages into reference shards of bounded size.
3. Match. Run the candidate (query) passages through their shard's automaton to get their matching statistics. The most
   heavily queried automata are broadcast, within a budget. The rest are built in the tasks that receive their queries.
4. Remove. Delete the maximal spans covered by matches of at least the minimum length.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from furrowlake.functions.columns import with_column_evaluated_once
from furrowlake.llm.arrays import (
    HASH_MULTIPLIER,
    as_bytes,
    iter_chunks,
    expand_run_lengths,
    find_run_starts,
    hash_shingles,
    split_words,
)
from furrowlake.llm.frames import (
    pack_row_struct,
    by_number,
    stored,
    assign_tiles,
    unpack_row_struct,
)
from furrowlake.llm.suffix_automaton import BYTES_PER_WORD, SuffixAutomaton, merge_spans
from furrowlake.operators.joins import lookup_join
from furrowlake.operators.sieve import KeySieve

# A passage covers the windows of one block of this many words, so a long document is spread across many shards.
_BLOCK_WORDS = 1024
_MAX_BROADCAST_SHARDS = 4096

_SPANS_SCHEMA = "array<struct<start: long, stop: long>>"
_SPAN_ARROW_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_WINDOWS_SCHEMA = "bucket int, hashes binary, origins binary"
_POINTERS_SCHEMA = "doc_id long, word long, source_id long, source_word long"
_PASSAGES_SCHEMA = "shard long, is_reference boolean, doc_id long, text_hash long, start long, stop long, words binary"
_MATCHES_SCHEMA = "doc_id long, text_hash long, start long, stop long"


@dataclass(frozen=True)
class PartitioningConfig:
    """Settings that control how the work is partitioned. None of them affects the result.

    Window hashes are larger than their text, so they are compared in ``passes``, with one pass on disk at a time.
    Each task compares the hashes of ``bucket_bytes`` of text and needs 5 to 20 times that much memory. A shuffle
    splits hashes at most ``fan_out`` ways to keep them batched: with the defaults, 128 GB of text needs one such
    shuffle per pass and 512 TB needs two. A shard holds about ``shard_words`` words. At most ``broadcast_bytes`` of
    automata are broadcast; for any other automaton, each task matches about ``tile_words`` words.
    """

    bucket_bytes: int = 16 << 20
    shard_words: int = 16_384
    broadcast_bytes: int = 64 << 20
    tile_words: int = 262_144
    fan_out: int = 4096
    passes: int = 2


def _first_occurrence_indices(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return, for each window, the index of a window with the same hash and the lowest document id."""
    order = np.argsort(hashes)
    run_starts = find_run_starts(hashes[order])
    ordered_ids = doc_ids[order]
    run_lengths = np.diff(run_starts, append=len(order))
    is_min_id = ordered_ids == np.repeat(
        np.minimum.reduceat(ordered_ids, run_starts), run_lengths
    )
    indices = np.empty_like(order)
    indices[order] = np.repeat(
        np.minimum.reduceat(np.where(is_min_id, order, len(order)), run_starts),
        run_lengths,
    )
    return indices


def _compress_origins(origins: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress rows of document ids and word offsets, to under two bytes per window."""
    deltas = np.diff(origins, prepend=0).astype("<i8", order="C")
    return zstandard.compress(
        deltas.view(np.uint8).reshape(-1, 8).T.copy().tobytes(), 1
    )


def _decompress_origins(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return byte_planes.T.copy().view("<i8").reshape(2, -1).cumsum(axis=1)


def _pack_window_buckets(
    hashes: np.ndarray, origins: np.ndarray, bucket: int, base: int, digit: int
) -> pa.RecordBatch:
    """Pack windows by target bucket: ``bucket`` with one ``digit`` replaced by that digit of the window's hash.

    For each hash, only the windows with the lowest document id keep it. The others, plus a copy of the first
    occurrence, get a hash salted per task, so even a passage found in a third of the corpus causes no bucket skew.
    """
    doc_ids = origins[0]
    first = _first_occurrence_indices(hashes, origins[0])
    originals = np.flatnonzero(doc_ids == doc_ids[first])
    duplicates = np.flatnonzero(doc_ids > doc_ids[first])
    salted = np.union1d(duplicates, first[duplicates])
    hashes = np.concatenate(
        [
            hashes[originals],
            (hashes[salted] + doc_ids.view(np.uint64).sum()) * HASH_MULTIPLIER,
        ]
    )
    origins = origins.take(np.concatenate([originals, salted]), axis=1)

    digits = ((hashes >> 24) // base**digit % base).astype(np.min_scalar_type(base))
    order = np.argsort(digits, kind="stable")
    starts = find_run_starts(digits[order])
    groups = np.split(order, starts[1:])
    return pa.record_batch(
        {
            "bucket": bucket
            + (digits[order[starts]].astype(np.int32) - bucket // base**digit % base)
            * base**digit,
            "hashes": [hashes[group].tobytes() for group in groups],
            "origins": [
                _compress_origins(origins.take(group, axis=1)) for group in groups
            ],
        }
    )


def _unpack_window_bucket(
    bucket: pa.Table, only_repeated: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's hashes and origins. Most hashes are unique, so ``only_repeated`` saves most of the memory."""
    chunks = [
        np.frombuffer(hashes.as_buffer(), np.uint64) for hashes in bucket["hashes"]
    ]
    hashes = np.concatenate(chunks)
    keep_mask = np.ones(len(hashes), bool)
    if only_repeated:
        sorted_hashes = np.sort(hashes)
        keep_mask = np.asarray(
            pc.is_in(
                hashes,
                pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
            )
        )
    by_chunk = zip(
        bucket["origins"].to_pylist(),
        np.split(keep_mask, np.cumsum(list(map(len, chunks)))),
        strict=False,
    )
    return hashes[keep_mask], np.hstack(
        [
            _decompress_origins(origins).compress(mask, axis=1)
            for origins, mask in by_chunk
        ]
    )


def _bucket_windows(
    texts: DataFrame,
    window_size: int,
    config: PartitioningConfig,
    num_buckets: int,
    pass_index: int,
) -> GroupedData:
    """Bucket one pass's windows (hash, document, offset) so each duplicate is grouped with an earlier occurrence."""
    num_digits = math.ceil(math.log(num_buckets, config.fan_out))
    base = math.ceil(num_buckets ** (1 / num_digits))

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            hashes, counts = hash_shingles(*split_words(chunk["text"]), window_size)
            rows, offsets = expand_run_lengths(counts)
            in_pass = np.flatnonzero(
                (hashes >> 8).astype(np.uint16) % config.passes == pass_index
            )
            hashes = hashes[in_pass]
            origins = np.stack(
                [chunk["doc_id"].to_numpy()[rows[in_pass]], offsets[in_pass]]
            )
            if len(hashes):
                yield _pack_window_buckets(
                    hashes,
                    origins,
                    xxhash.xxh3_64_intdigest(origins[0]) % base**num_digits,
                    base,
                    0,
                )

    def rebucket_by(digit: int) -> Callable[[pa.Table], pa.Table]:
        return lambda bucket: pa.table(
            _pack_window_buckets(
                *_unpack_window_bucket(bucket), bucket["bucket"][0].as_py(), base, digit
            )
        )

    grouped = by_number(
        texts.select("doc_id", "text").mapInArrow(hash_windows, _WINDOWS_SCHEMA),
        "bucket",
        base**num_digits,
    )
    for digit in range(1, num_digits):
        grouped = by_number(
            grouped.applyInArrow(rebucket_by(digit), _WINDOWS_SCHEMA),
            "bucket",
            base**num_digits,
        )
    return grouped


def _point_to_sources(bucket: pa.Table) -> pa.Table:
    """Link each window in a bucket to the first occurrence of its hash, if that is in an earlier document."""
    hashes, (doc_ids, offsets) = _unpack_window_bucket(bucket, only_repeated=True)
    first = _first_occurrence_indices(hashes, doc_ids)
    is_dup = doc_ids > doc_ids[first]
    source = first[is_dup]
    return pa.table(
        {
            "doc_id": doc_ids[is_dup],
            "word": offsets[is_dup],
            "source_id": doc_ids[source],
            "source_word": offsets[source],
        }
    )


def _stretches(windows: GroupedData, min_words: int) -> DataFrame:
    return (
        windows.applyInArrow(_point_to_sources, _POINTERS_SCHEMA)
        .withColumns(
            {
                f"{prefix}block": floor(col(f"{prefix}word") / _BLOCK_WORDS)
                for prefix in ("", "source_")
            }
        )
        .groupBy("doc_id", "block", "source_id", "source_block")
        .agg(
            F.min("word").alias("start"),
            (F.max("word") + min_words).alias("stop"),
            F.min("source_word").alias("source_start"),
            (F.max("source_word") + min_words).alias("source_stop"),
        )
    )


def _find_candidate_spans(
    texts: DataFrame, min_words: int, config: PartitioningConfig
) -> DataFrame:
    """Return candidate spans, each paired with a span of an earlier document that shares some of its window hashes.

    Windows are assigned to passes by hash, so identical windows are in the same pass. Materializing a pass releases
    its shuffle data before the next one starts.
    """
    pass_bytes = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // config.passes
    num_buckets = max(
        pass_bytes // config.bucket_bytes + 2,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    passes = (
        _bucket_windows(texts, min_words, config, num_buckets, pass_index)
        for pass_index in range(config.passes)
    )
    return reduce(
        DataFrame.union, (stored(_stretches(windows, min_words)) for windows in passes)
    )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per requested passage of each document, including the passage's words."""
    for chunk in iter_chunks(batches):
        passages = []
        for doc, text in zip(
            chunk.drop_columns("text").to_pylist(), as_bytes(chunk["text"]), strict=True
        ):
            words = text.split()
            for span in doc.pop("wanted"):
                passages.append(
                    {
                        **span,
                        **doc,
                        "words": b" ".join(words[span["start"] : span["stop"]]),
                    }
                )
        yield pa.RecordBatch.from_pylist(passages).select(
            [field.split()[0] for field in _PASSAGES_SCHEMA.split(",")]
        )


def _build_shard_passages(
    texts: DataFrame, candidates: DataFrame, config: PartitioningConfig
) -> DataFrame:
    """Return the reference passages (``is_reference``) of each ``shard`` and the query passages to match against it."""
    sources = stored(
        candidates.groupBy("source_id", "source_block").agg(
            F.min("source_start").alias("start"), F.max("source_stop").alias("stop")
        )
    )
    reference_words = sources.agg(F.sum(col("stop") - col("start"))).first()[0] or 0
    shard = pmod(
        xxhash64("source_id", "source_block"), reference_words // config.shard_words + 1
    ).alias("shard")
    references = sources.select(
        col("source_id").alias("doc_id"), shard, "start", "stop"
    )
    queries = candidates.groupBy("doc_id", "block", shard).agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    # Each document's list is bounded: at most one reference per block and one query per window.
    spans_by_doc = (
        references.withColumn("is_reference", lit(True))
        .unionByName(queries.drop("block").withColumn("is_reference", lit(False)))
        .groupBy("doc_id")
        .agg(
            collect_list(struct("shard", "is_reference", "start", "stop")).alias(
                "wanted"
            )
        )
    )
    doc_filter = KeySieve(
        candidates.select(explode(array("doc_id", "source_id")).alias("doc_id")),
        ["doc_id"],
    )
    return (
        doc_filter.caught(texts)
        .join(spans_by_doc, "doc_id")
        .mapInArrow(_extract_passages, _PASSAGES_SCHEMA)
    )


def _build_automaton(passages: pa.Table) -> SuffixAutomaton:
    references = (
        passages.filter(passages["is_reference"])
        .select(["doc_id", "words"])
        .to_pylist()
    )
    return SuffixAutomaton(
        (passage["doc_id"], passage["words"].split()) for passage in references
    )


def _match_passages(
    automaton: SuffixAutomaton, passages: pa.Table | pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    """Return the repeated spans in the query rows of ``passages``, as word offsets within their documents."""
    matches = [
        (
            query["doc_id"],
            query["text_hash"],
            query["start"] + start,
            query["start"] + stop,
        )
        for query in passages.filter(pc.invert(passages["is_reference"])).to_pylist()
        for start, stop in automaton.repeated_spans(
            query["words"].split(), query["doc_id"], min_words
        )
    ]
    return pa.record_batch(
        list(np.array(matches, np.int64).reshape(-1, 4).T),
        ["doc_id", "text_hash", "start", "stop"],
    )


def _broadcast_hot_shards(passages: DataFrame, max_bytes: int) -> Broadcast:
    """Broadcast serialized automata for the most queried shards whose worst-case total size fits in ``max_bytes``."""

    def build_serialized(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [_build_automaton(shard).to_bytes()],
            }
        )

    is_reference = col("is_reference")
    num_words = col("stop") - col("start") + 1
    shard_stats = passages.groupBy("shard").agg(
        F.sum(
            when(is_reference, num_words * BYTES_PER_WORD + octet_length("words"))
        ).alias("most_bytes"),
        F.sum(when(~is_reference, num_words)).alias("visiting"),
    )
    hot_shards = shard_stats.orderBy(desc("visiting"), "shard").take(
        _MAX_BROADCAST_SHARDS
    )
    cumulative_bytes = accumulate(row.most_bytes for row in hot_shards)
    shard_ids = [
        row.shard
        for row, total in zip(hot_shards, cumulative_bytes, strict=True)
        if total <= max_bytes
    ]
    shards = passages.filter(is_reference & col("shard").isin(shard_ids)).groupBy(
        "shard"
    )
    automata = shards.applyInArrow(
        build_serialized, "shard long, automaton binary"
    ).collect()
    return passages.sparkSession.sparkContext.broadcast(dict(automata))


def _find_repeated_spans(
    passages: DataFrame, min_words: int, config: PartitioningConfig
) -> DataFrame:
    automata = _broadcast_hot_shards(passages, config.broadcast_bytes)

    def match_broadcast_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["shard"].unique().to_pylist():
                automaton = SuffixAutomaton.from_bytes(automata.value[shard])
                yield _match_passages(
                    automaton, batch.filter(pc.equal(batch["shard"], shard)), min_words
                )

    def match_tile(tile: pa.Table) -> pa.Table:
        return pa.table(_match_passages(_build_automaton(tile), tile, min_words))

    is_broadcast = col("shard").isin(list(automata.value))
    map_side_queries = passages.filter(
        is_broadcast & ~col("is_reference")
    ).sortWithinPartitions("shard")
    tiles = assign_tiles(
        passages.filter(~is_broadcast),
        "shard",
        side="is_reference",
        draw=xxhash64("doc_id", "start"),
        weight=col("stop") - col("start"),
        limit=config.tile_words,
    )
    tile_matches = tiles.groupBy("shard", "tile").applyInArrow(
        match_tile, _MATCHES_SCHEMA
    )
    return map_side_queries.mapInArrow(match_broadcast_shards, _MATCHES_SCHEMA).union(
        tile_matches
    )


def _remove_word_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """Remove the given word ranges from ``text``, along with the whitespace that follows each range."""
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    offsets = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    remaining = b"".join(
        text[start:stop] for start, stop in list(pairwise(offsets))[::2]
    )
    return remaining.rstrip() if offsets[-2] == len(text) else remaining


def _remove_spans_batch(texts: pa.Array, found: pa.Array) -> pa.Array:
    results = []
    for text, matches in zip(as_bytes(texts), found.to_pylist(), strict=True):
        spans = merge_spans(
            sorted((match["start"], match["stop"]) for match in matches or ())
        )
        results.append(
            (
                _remove_word_spans(text, spans) if spans else text,
                list(map(tuple, spans)),
            )
        )
    return pa.array(
        results, pa.struct({"text": pa.binary(), "spans": pa.list_(_SPAN_ARROW_TYPE)})
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 13,
    config: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Remove from each ``text`` every run of at least ``min_words`` words that also occurs under a lower ``doc_id``.

    Words are compared exactly and always against the input texts, so a passage is kept in the first document and
    removed from all others. Every row is returned with all its columns and its ``text`` deduplicated, plus
    ``removed_spans`` (ranges of word offsets) and ``n_removed``, which overwrite existing columns with those names.
    Whitespace in the remaining text is preserved. Repeats within a document, or between rows with the same id, are
    kept. Rows with a null id or text pass through unchanged and do not affect other rows. Ids must be integers, texts
    are never truncated, and empty input produces empty output.

    There are no false positives. A repeat can be missed only if two different windows collide on a 64-bit hash.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    rows = pack_row_struct(
        docs, doc_id=col("doc_id").cast("long"), text_hash=xxhash64("text")
    )
    texts = rows.select("doc_id", "text_hash", "row.text").dropna()
    passages = stored(
        _build_shard_passages(
            texts, _find_candidate_spans(texts, min_words, config), config
        )
    )
    matches = stored(
        _find_repeated_spans(passages, min_words, config)
        .groupBy("doc_id", "text_hash")
        .agg(collect_set(struct("start", "stop")).alias("found"))
    )

    doc_filter = KeySieve(matches, ["doc_id"])
    removal_expr = arrow_udf(
        _remove_spans_batch, f"struct<text: binary, spans: {_SPANS_SCHEMA}>"
    )("row.text", "found")
    deduplicated = with_column_evaluated_once(
        lookup_join(doc_filter.caught(rows), matches, ["doc_id", "text_hash"]),
        "cut",
        removal_expr,
    ).select(col("row").withField("text", col("cut.text").cast("string")), "cut.spans")
    unchanged = doc_filter.missed(rows).select(
        "row", array().cast(_SPANS_SCHEMA).alias("removed_spans")
    )
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return unpack_row_struct(
        unchanged.union(deduplicated).withColumn("n_removed", n_removed),
        "removed_spans",
        "n_removed",
    )
