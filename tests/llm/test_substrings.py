import random
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from furrowlake.llm.frames import by_number
from furrowlake.llm.jobs import KEPT_WORDS_SQL, repeated_span_removal
from furrowlake.llm.substrings import PartitioningConfig, remove_repeated_spans
from furrowlake.llm.suffix_automaton import BYTES_PER_WORD, SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_extra_columns,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    sample_data_dir,
)

LETTERS = st.text("abc", max_size=25)


def reference_dedup_words(rows: list[tuple], min_words: int) -> list[tuple]:
    def extract_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]

    first_doc_by_ngram, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_by_ngram.update(dict.fromkeys(extract_ngrams(text), doc_id))
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(min_words)
        }
        results.append(
            (
                doc_id,
                [
                    word
                    for i, word in enumerate(split_words(text))
                    if i not in removed_indices
                ],
                len(removed_indices),
            )
        )
    return results


def assert_matches_brute_force(spark, rows, min_words, config=PartitioningConfig()):
    deduplicated = remove_repeated_spans(
        documents(spark, rows), min_words, config
    ).select("doc_id", "text", "n_removed")
    assert_rows_equal(
        [
            (doc_id, split_words(text), n_removed)
            for doc_id, text, n_removed in collect_rows(deduplicated)
        ],
        reference_dedup_words(rows, min_words),
    )


@given(
    passages=st.lists(st.tuples(st.integers(0, 3), LETTERS), max_size=5),
    text=LETTERS,
    before=st.integers(0, 4),
)
def test_matching_statistics_count_only_earlier_documents(passages, text, before):
    earlier_text = "|".join(passage for doc_id, passage in passages if doc_id < before)
    expected = [
        max(n for n in range(stop + 1) if text[stop - n : stop] in earlier_text)
        for stop in range(1, len(text) + 1)
    ]
    assert list(SuffixAutomaton(passages).matching_statistics(text, before)) == expected


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 50, 10**6])
def test_serialized_automaton_is_within_size_bound(vocabulary):
    rng = random.Random(vocabulary)
    words = [b"%060d" % rng.randrange(vocabulary) for _ in range(50_000)]
    assert len(SuffixAutomaton([(2**62, words)]).to_bytes()) < len(words) * (
        BYTES_PER_WORD + 60
    )


def test_job_matches_sql(spark):
    assert_matches_sql(
        repeated_span_removal(spark, sample_data_dir("sf0.01")),
        KEPT_WORDS_SQL,
        sample_data_dir("sf0.01"),
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "fan_out"), [(0, 2), (100_000, 5), (10**8, 4096)]
)
def test_result_is_independent_of_partitioning_config(spark, broadcast_bytes, fan_out):
    rng = random.Random(4)
    footer = prose(rng, 12)
    texts = [
        " ".join(rng.choices("abcde", k=rng.randrange(60)))
        + f" {footer}" * (i % 3 == 0)
        for i in range(200)
    ]
    rows = list(
        zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts, strict=True)
    )
    assert_matches_brute_force(
        spark, rows, 5, PartitioningConfig(1000, 200, broadcast_bytes, 150, fan_out)
    )


def test_handles_edge_cases_and_long_texts(spark):
    rng = random.Random(5)
    long_doc_words = prose(rng, 40_000).split()
    self_repeated_text = prose(rng, 20)
    same_id_text = prose(rng, 20)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[
            (10, " ".join(long_doc_words)),
            (
                11,
                "\n".join(
                    long_doc_words[1000:3000]
                    + long_doc_words[:12]
                    + ["|"]
                    + long_doc_words[1018:1031]
                ),
            ),
            (9, " ".join(long_doc_words[-500:])),
        ],
        *[
            (12, f"{self_repeated_text} {self_repeated_text}"),
            (None, self_repeated_text),
            (None, same_id_text),
            (13, same_id_text),
            (13, same_id_text),
            (13, f"{self_repeated_text} new {same_id_text}"),
        ],
        *[(14, "x " * 5000), (15, "x " * 13), (15, "x " * 13), (16, "X " * 13)],
    ]
    assert_matches_brute_force(spark, rows, 13)


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    rows = [
        (1, "a b c d"),
        (2, " one\n\na b\tc two  b c d\n"),
        (3, "a b c"),
        (4, None),
        (5, " left\talone "),
    ]
    deduplicated = remove_repeated_spans(
        with_extra_columns(documents(spark, rows), "n_removed", "text_hash", "cut"),
        min_words=3,
    )
    assert_rows_equal(
        deduplicated.select(
            "doc_id", "text", "removed_spans.start", "removed_spans.stop"
        ),
        [
            (*rows[0], [], []),
            (2, " one\n\ntwo", [1, 5], [4, 8]),
            (3, "", [0], [3]),
            (*rows[3], [], []),
            (*rows[4], [], []),
        ],
    )
    assert_extra_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert_rows_equal(remove_repeated_spans(documents(spark, [])), [])


def test_ngram_hashes_are_split_across_shuffles(spark):
    words = [f"w{i}" for i in range(4000)]
    with patch("furrowlake.llm.substrings.by_number", wraps=by_number) as shuffle_spy:
        assert_matches_brute_force(
            spark, [(1, " ".join(words)), (2, " ".join(words[50:63]))], 13
        )
    hash_counts = [
        sum(len(row.hashes) // 8 for row in call.args[0].collect())
        for call in shuffle_spy.call_args_list
    ]
    assert sum(hash_counts) >= len(words) - 12 and max(hash_counts) < 0.6 * len(words)
