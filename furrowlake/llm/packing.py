"""Pack documents into fixed-length training sequences, splitting only documents longer than a sequence.

Full-length pieces are never shuffled. Shorter pieces are packed in parallel, in groups of bounded size. Each group
is a contiguous range of input rows, so an ordering such as a curriculum is preserved to within one group.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    isnotnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from furrowlake.functions.columns import column
from furrowlake.llm.arrays import bounds, iter_chunks, expand_run_lengths
from furrowlake.llm.bin_completion import complete_bins
from furrowlake.llm.frames import pack_row_struct, by_number, stored, unpack_row_struct
from furrowlake.llm.tokens import Encoder
from furrowlake.operators.joins import lookup_join
from furrowlake.session import create_small_dataframe

_PIECE_SCHEMA = (
    StructType()
    .add("piece", "integer")
    .add("start", "long")
    .add("length", "long")
    .add("token_ids", "binary")
)

# Larger than the chunk size used elsewhere, because each chunk re-encodes its distinct words.
_CHUNK_BYTES = 12 << 20

# monotonically_increasing_id stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


def _split_token_ids(
    ids: np.ndarray, counts: np.ndarray, max_tokens: int, end_id: int
) -> tuple[np.ndarray, list[pa.Array]]:
    """Append ``end_id`` to each text and split it into pieces. Return each piece's text index and the piece columns."""
    ids = np.insert(ids, bounds(counts)[1:], end_id).astype("<i4", copy=False)
    text_lengths = counts + 1
    piece_counts = -(-text_lengths // max_tokens)
    text_idx, piece_idx = expand_run_lengths(piece_counts)
    stops = (
        text_lengths[text_idx] - (piece_counts[text_idx] - 1 - piece_idx) * max_tokens
    )
    starts = np.maximum(stops - max_tokens, 0)
    buffers = [
        None,
        pa.py_buffer(bounds(stops - starts) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    token_ids = pa.Array.from_buffers(pa.large_binary(), len(text_idx), buffers).cast(
        pa.binary()
    )
    return text_idx, [
        pa.array(piece_idx, pa.int32()),
        pa.array(starts),
        pa.array(stops - starts),
        token_ids,
    ]


def _get_cached_encoder(tokenizer: dict) -> Encoder:
    """Return the encoder, cached on the worker's copy of the broadcast so later tasks can reuse its word cache."""
    if "encoder" not in tokenizer:
        tokenizer["encoder"] = Encoder(tokenizer["definition"])
    return tokenizer["encoder"]


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, max_tokens: int = 1024
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and return one row per piece of at most ``max_tokens`` tokens.

    Only a document's first piece can be shorter than that. Null or empty text encodes to just ``end_id``, and duplicate
    rows are processed independently. ``text`` is replaced by ``piece`` (0-based), ``start`` (token offset), ``length``
    and ``token_ids`` (little-endian 32-bit integers), which overwrite input columns of the same name.
    ``tokenizer_file`` is a ``tokenizers`` JSON file on the submitting machine and is broadcast to the executors.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            text_idx, piece_columns = _split_token_ids(
                *_get_cached_encoder(tokenizer.value).encode(chunk["text"]),
                max_tokens,
                end_id,
            )
            yield pa.record_batch(
                [chunk["row"].take(text_idx), *piece_columns],
                ["row", *_PIECE_SCHEMA.names],
            )

    row_struct = struct(*map(column, docs.drop("text").columns))
    rows = docs.select(
        row_struct.alias("row"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    return unpack_row_struct(
        rows.mapInArrow(
            tokenize_batches, StructType([rows.schema["row"], *_PIECE_SCHEMA])
        ),
        *_PIECE_SCHEMA.names,
    )


def _add_piece_index(pieces: DataFrame, order_by: str | None) -> tuple[DataFrame, int]:
    """Return materialized pieces with a 0-based ``number``, and their count. Collects a row per partition and label."""
    sort_key = lit(0) if order_by is None else column(order_by)
    with_ids = stored(
        pack_row_struct(
            pieces,
            length=col("length"),
            label=sort_key,
            mark=monotonically_increasing_id(),
        )
    )
    with_ids = with_ids.withColumn(
        "run", xxhash64("label", shiftright("mark", _ROW_BITS))
    )
    runs = with_ids.groupBy("run", "label").agg(
        F.min("mark").alias("first"), F.max("mark").alias("last")
    )
    runs = runs.orderBy("label", "first").drop("label").collect()
    *starts, num_pieces = accumulate(
        (run.last - run.first + 1 for run in runs), initial=0
    )
    offsets = [
        (run.run, start - run.first) for run, start in zip(runs, starts, strict=True)
    ]
    with_offsets = lookup_join(
        with_ids,
        create_small_dataframe(pieces.sparkSession, offsets, "run long, shift long"),
        ["run"],
    )
    return (
        with_offsets.select(
            "row", "length", (col("mark") + col("shift")).alias("number")
        ),
        num_pieces,
    )


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = 1024,
    *,
    order_by: str | None = None,
    group_pieces: int = 32_768,
    search_steps: int = 100_000,
) -> DataFrame:
    """Bin-pack pieces into sequences, adding each piece's ``sequence_id`` and ``offset`` (contiguous from 0).

    Both are null if ``length`` is null or outside 1 to ``max_tokens``. Duplicate rows are packed independently. The two
    columns overwrite input columns of the same name, and all others pass through. Empty input gives empty output.

    Each group of ``group_pieces`` consecutive pieces is packed by bin completion, using the best packing found within
    ``search_steps``. A sequence's id is the index of its first piece, so ids follow input order but have gaps.
    ``order_by`` optionally names a column that orders the input partitions, such as the source file name.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_pylist()
        row_numbers = group["number"].to_pylist()
        indices_by_length = defaultdict(list)
        for index in sorted(
            range(len(group)), key=row_numbers.__getitem__, reverse=True
        ):
            indices_by_length[lengths[index]].append(index)
        sequence_ids, offsets = np.zeros((2, len(group)), np.int64)
        for bin_lengths in complete_bins(lengths, max_tokens, search_steps):
            members = sorted(
                (indices_by_length[length].pop() for length in bin_lengths),
                key=row_numbers.__getitem__,
            )
            sequence_ids[members] = row_numbers[members[0]]
            offsets[members] = list(
                accumulate((lengths[member] for member in members[:-1]), initial=0)
            )
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    indexed, num_pieces = _add_piece_index(pieces, order_by)
    is_full = col("length") == max_tokens
    is_short = col("length").between(1, max_tokens - 1).eqNullSafe(True)
    passthrough = indexed.filter(~is_short).select(
        "row",
        when(is_full, col("number")).alias("sequence_id"),
        when(is_full, 0).cast("long").alias("offset"),
    )
    short_pieces = indexed.filter(is_short).withColumn(
        "group", floor(col("number") / group_pieces).cast("int")
    )
    groups = by_number(short_pieces, "group", num_pieces // group_pieces + 1)
    return unpack_row_struct(
        passthrough.union(groups.applyInArrow(pack_group, passthrough.schema)),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "pieces"
    )
    return (
        packed.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
