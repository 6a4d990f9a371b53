import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from furrowlake.llm.jobs import near_duplicates, read_table
from furrowlake.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    assign_cluster_leaders,
)
from furrowlake.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_extra_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows, sample_data_dir


def plain_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def signed(number: int) -> int:
    return number - (number >> 63 << 64)


def brute_force_components(fingerprints: list[int], max_distance: int = 4) -> list[int]:
    """Return the smallest index in each fingerprint's connected component, using all-pairs comparison."""
    values = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_every_bit_difference_is_excluded_by_some_mask(distance):
    bit_diffs = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], distance)],
        np.uint64,
    )
    masks = build_covering_masks(distance).view(np.uint64)
    assert (bit_diffs[:, None] & masks == 0).any(axis=1).all() and np.bitwise_count(
        masks
    ).min() >= 32


def test_job_matches_all_pairs_comparison(spark):
    data_dir = sample_data_dir("sf0.01")
    ids, texts = zip(
        *sorted(
            collect_rows(
                read_table(spark, data_dir, "documents").select("doc_id", "text")
            )
        ),
        strict=True,
    )
    fingerprints = list(map(plain_simhash, texts))
    expected = [
        (ids[i], f"{fingerprints[i]:016x}", ids[leader])
        for i, leader in enumerate(brute_force_components(fingerprints))
    ]
    assert_rows_equal(near_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize("tile_rows", [4096, 16])
def test_clustering_handles_transitive_matches_and_bucket_skew(spark, tile_rows):
    rng, chain = random.Random(2), [2**64 - 1]
    for _ in range(60):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([4] * 9 + [5])))
        )
    sparse_fingerprints = [
        sum(1 << bit for bit in rng.sample(range(64), 5)) for _ in range(700)
    ]
    fingerprints = rng.sample(
        chain + sparse_fingerprints + sparse_fingerprints[:50], 811
    )
    df = create_small_dataframe(
        spark, enumerate(map(signed, fingerprints)), "id long, fingerprint long"
    )
    assert_rows_equal(
        assign_cluster_leaders(df, col("id"), tile_rows=tile_rows).select(
            "id", "leader"
        ),
        enumerate(brute_force_components(fingerprints)),
    )


@pytest.fixture
def odd_rows():
    long_text = prose(random.Random(3), 50_000)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *[
            (10, long_text),
            (9, f"{long_text.upper()} end"),
            (None, long_text),
            (None, "nobody has this"),
            (None, "nobody has this"),
        ],
        *[
            (20, "a repeated row"),
            (20, "a repeated row"),
            (20, "another text with its id"),
        ],
    ]


def test_clusters_all_edge_case_rows(spark, odd_rows):
    leaders = [0, 0, 0, 3, 4, 5, 6, 9, 9, 9, None, None, 20, 20, 20]
    expected = [
        (doc_id, signed(plain_simhash(text)), leader)
        for (doc_id, text), leader in zip(odd_rows, leaders, strict=True)
    ]
    assert_rows_equal(
        near_duplicate_groups(
            with_extra_columns(documents(spark, odd_rows), "fingerprint", "leader")
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster(spark, odd_rows):
    deduplicated = drop_near_duplicates(
        with_extra_columns(documents(spark, odd_rows), "fingerprint")
    )
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [odd_rows[i] for i in (0, 3, 4, 5, 6, 8, 10, 12, 14)],
    )
    assert_extra_columns_preserved(deduplicated)


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_handles_empty_input(spark, operator):
    assert_rows_equal(operator(documents(spark, [])), [])
