import random
import struct

import numpy as np
import pytest
import xxhash

from furrowlake.llm.fingerprints import OnePermutationMinHash, fingerprint_documents
from furrowlake.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_extra_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows


def spark_xxhash64(*values: int | str | bytes) -> int:
    """Reproduce Spark's xxhash64 for 32-bit integers, strings and packed longs."""
    result = 42
    for value in values:
        result = xxhash.xxh64_intdigest(
            struct.pack("<i", value) if isinstance(value, int) else value, result
        )
    return result - (result >> 63 << 64)


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def reference_fingerprint(text: str | None, bins: int, bits: int) -> list[int]:
    min_hashes = {}
    for value in sorted(
        (spark_xxhash64(0, *shingle) for shingle in shingles_of(text)), reverse=True
    ):
        min_hashes[(value + 2**63) * bins >> 64] = value
    bit_string = ""
    for target_bin in range(bins):
        probes = [
            spark_xxhash64(0, target_bin, -1 - attempt) % bins for attempt in range(8)
        ]
        fallbacks = sorted(
            (spark_xxhash64(0, target_bin, source_bin), source_bin)
            for source_bin in min_hashes
        )
        source_bin = next(
            (probe for probe in probes if probe in min_hashes), fallbacks[0][1]
        )
        value = min_hashes.get(
            target_bin,
            spark_xxhash64(struct.pack("<q", min_hashes[source_bin]), target_bin),
        )
        bit_string += format(value % 2**bits, f"0{bits}b")
    return list(
        struct.unpack(
            f">{len(bit_string) // 64}q",
            int(bit_string, 2).to_bytes(len(bit_string) // 8),
        )
    )


def compute_similarities(spark, pairs, minhash=OnePermutationMinHash()):
    df = create_small_dataframe(spark, pairs, "left string, right string")
    return np.ravel(
        collect_rows(
            df.select(
                minhash.similarity(
                    minhash.fingerprint("left"), minhash.fingerprint("right")
                )
            )
        )
    )


@pytest.mark.parametrize(("bins", "bits"), [(128, 4), (64, 1), (8, 32)])
def test_fingerprints_match_reference_implementation(spark, bins, bits):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, words) for words in (4, 5, 6, 30, 300, 30_000)),
        "again " * 500,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    result_df = fingerprint_documents(
        documents(spark, rows), OnePermutationMinHash(bins, bits)
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, text, reference_fingerprint(text, bins, bits))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize(("words", "bits"), [(16, 4), (60, 1), (1000, 2)])
def test_similarity_is_unbiased_regardless_of_empty_bins(spark, words, bits):
    rng, pairs = random.Random(words), []
    for _ in range(200):
        shared_prefix = prose(rng, words * 3 // 4)
        pairs.append([f"{shared_prefix} {prose(rng, words // 4)}" for _ in range(2)])
    shingles = [list(map(shingles_of, pair)) for pair in pairs]
    errors = compute_similarities(spark, pairs, OnePermutationMinHash(bits=bits)) - [
        len(a & b) / len(a | b) for a, b in shingles
    ]
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.1


def test_similarity_is_one_for_equivalent_texts_and_low_for_unrelated_texts(spark):
    assert list(
        compute_similarities(
            spark, [(None, " "), ("a b", "a\nb"), ("x " * 9, "x " * 90)]
        )
    ) == [1, 1, 1]
    unrelated_scores = compute_similarities(
        spark, [(None, "one"), *((f"left{i}", f"right{i}") for i in range(100))]
    )
    assert 0 <= unrelated_scores.min() and unrelated_scores.max() < 0.15


def test_plan_has_no_python_udfs_or_shuffles(spark, capsys):
    fingerprint_documents(
        spark.range(5).selectExpr("cast(id AS string) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        not any(node in plan for node in ("Python", "Arrow", "Exchange"))
        and plan.count("regexp_extract_all") == 1
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_extra_columns(documents(spark, [(1, "a")]), "fingerprint")
    assert_extra_columns_preserved(fingerprint_documents(docs))
    assert_rows_equal(fingerprint_documents(docs.limit(0)), [])


@pytest.mark.parametrize(
    "settings",
    [{"bins": 100}, {"bits": 3}, {"bins": 8, "bits": 4}, {"shingle_words": 0}],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="must"):
        OnePermutationMinHash(**settings)
