import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, chain
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit
from tokenizers import Tokenizer

from furrowlake.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from furrowlake.llm.jobs import TOKENIZER_FILE, packed_pieces, read_table
from furrowlake.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from furrowlake.llm.tokens import Encoder
from furrowlake.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_extra_columns,
)
from tests.support import assert_rows_equal, collect_rows, sample_data_dir

FRAGMENTS = [*"  \n\t\r\x1c\x85\xa0 　 ab'sé語😀1.«—", "the", "'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
    max_size=8,
)


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizers_of(name: str) -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_file(tokenizer_file(name)), Encoder(
        Path(tokenizer_file(name)).read_text("utf-8")
    )


def encode_token_ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    return tokenizers_of(name)[0].encode(text or "", add_special_tokens=False).ids


def reference_chunks(rows, max_tokens):
    for doc_id, text in rows:
        ids = np.array([*encode_token_ids(text), 2], "<u4")
        for chunk_index, stop in enumerate(range(len(ids), 0, -max_tokens)[::-1]):
            start = max(stop - max_tokens, 0)
            yield doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes()


def min_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count by minimizing (bin count, last bin's load) for each subset of items."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        transitions = [
            (best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        ]
        best.append(
            min(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
                for (bins, load), size in transitions
            )
        )
    return best[-1][0]


def count_sequences(packed, max_tokens) -> int:
    """Return the sequence count, asserting that each sequence is contiguous and within max_tokens."""
    sequences = defaultdict(list)
    for sequence_id, *placement in sorted(
        collect_rows(packed.select("sequence_id", "offset", "length"))
    ):
        sequences[sequence_id].append(placement)
    for placements in sequences.values():
        offsets, lengths = zip(*placements, strict=True)
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= max_tokens
        )
    return len(sequences)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500)
@given(texts=TEXTS)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ids, counts = tokenizers_of(name)[1].encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [
        encode_token_ids(text, name) for text in texts
    ]


def test_exhaustive_bin_completion_is_optimal():
    rng, improved = random.Random(9), 0
    for _ in range(600):
        low, high = rng.choice([(1, 40), (6, 22), (8, 18)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(0, 11))]
        bins = complete_bins(sizes, 40, max_steps=10**9)
        assert Counter(chain(*bins)) == Counter(sizes) and all(
            sum(items) <= 40 for items in bins
        )
        assert bin_count_lower_bound(sizes, 40) <= len(bins) == min_bin_count(sizes, 40)
        improved += len(bins) < len(best_fit_decreasing(sizes, 40))
    assert improved > 10


@pytest.mark.parametrize(("steps", "bins_saved"), [(0, 0), (50, 0), (50_000, 20)])
def test_step_limited_search_is_never_worse_than_best_fit(steps, bins_saved):
    sizes = random.Random(10).choices(range(200, 500), k=3000)
    bins = complete_bins(sizes, 1024, steps)
    assert Counter(chain(*bins)) == Counter(sizes) and max(map(sum, bins)) <= 1024
    assert len(bins) <= len(best_fit_decreasing(sizes, 1024)) - bins_saved


def test_job_packs_all_tokens_at_least_as_tightly_as_best_fit(spark):
    data_dir = sample_data_dir("sf0.01")
    packed = packed_pieces(spark, data_dir)
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(collect_rows(texts), 1024)
    ]
    assert_rows_equal(packed.drop("sequence_id", "offset"), expected)
    assert count_sequences(packed, 1024) <= len(
        best_fit_decreasing([chunk[3] for chunk in expected], 1024)
    )


def test_edge_case_texts_round_trip_through_packing(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "a repeated row")] * 3,
        (8, prose(random.Random(11), 9000)),
    ]
    rows += [(word_count, " a" * word_count) for word_count in (14, 15, 16, 31)]
    chunks = tokenize_and_split(
        documents(spark, rows), tokenizer_file(), end_id=2, max_tokens=16
    )
    packed = pack_pieces(chunks, 16, group_pieces=100)
    assert_rows_equal(packed.drop("sequence_id", "offset"), reference_chunks(rows, 16))
    sequences = dict(
        collect_rows(assemble_sequences(packed).select("sequence_id", "token_ids"))
    )
    assert len(sequences) == count_sequences(packed, 16)
    for sequence_id, offset, ids in collect_rows(
        packed.select("sequence_id", "offset", "token_ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_sequences_respect_order_by(spark):
    chunks = spark.range(600, numPartitions=3).select(
        (-floor(col("id") / 50)).alias("file"), lit(3).alias("length")
    )
    packed = pack_pieces(chunks, 15, order_by="file", group_pieces=50)
    files = [
        file for _, file in sorted(collect_rows(packed.select("sequence_id", "file")))
    ]
    assert files == sorted(files) and count_sequences(packed, 15) == 120


def test_chunks_with_invalid_length_are_unassigned(spark):
    packed = pack_pieces(
        create_small_dataframe(spark, [(None,), (0,), (9,)], "length int"), 8
    )
    assert_rows_equal(packed, [(None, None, None), (0, None, None), (9, None, None)])


def test_handles_extra_columns_and_empty_input(spark):
    docs = with_extra_columns(
        documents(spark, [(1, "a")]), "piece", "Length", "offset", "run"
    )
    assert_extra_columns_preserved(
        pack_pieces(tokenize_and_split(docs, tokenizer_file(), end_id=2))
    )
    assert_rows_equal(
        pack_pieces(tokenize_and_split(docs.limit(0), tokenizer_file(), end_id=2)), []
    )


def test_encoder_is_reused_across_tasks_on_a_worker(spark):
    docs = documents(spark, [(1, "one two")])
    with patch.object(
        type(docs), "mapInArrow", autospec=True, side_effect=type(docs).mapInArrow
    ) as map_in_arrow_spy:
        tokenize_and_split(docs, tokenizer_file(), end_id=2)
    input_df, map_fn, _ = map_in_arrow_spy.call_args.args
    batches = input_df.toArrow().to_batches()
    with patch("furrowlake.llm.packing.Encoder", wraps=Encoder) as encoder_spy:
        assert list(map_fn(batches)) == list(map_fn(batches))
    assert encoder_spy.call_count == 1
