import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from furrowlake.llm.frames import stored
from furrowlake.llm.jobs import read_table
from furrowlake.session import run_concurrently, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    prose,
    with_extra_columns,
    split_words,
)
from tests.llm.test_packing import count_sequences, reference_chunks
from tests.llm.test_simhash import brute_force_components, plain_simhash
from tests.llm.test_substrings import reference_dedup_words
from tests.support import assert_rows_equal, collect_rows, sample_data_dir

STAGES = [stage for _, stage in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def data_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    """Return the input documents followed by the output of each pipeline stage."""
    tables = [read_table(spark, data_dir, "documents")]
    for stage in STAGES:
        tables.append(stored(stage(spark, tables[-1], data_dir)))
    return tables


def collect_texts(docs):
    return sorted(collect_rows(docs.select("doc_id", "text")))


def test_intermediate_stages_preserve_schema_and_valid_char_counts(tables):
    assert all(
        docs.dtypes == tables[0].dtypes
        and docs.filter("n_chars <> length(text)").isEmpty()
        for docs in tables[:-1]
    )


def test_quality_filter_agrees_with_labels(spark, tables, data_dir):
    retained_texts = dict(collect_texts(tables[1]))
    labels = collect_rows(
        read_table(spark, data_dir, "labels").select("doc_id", "quality")
    )
    assert tables[1].exceptAll(tables[0]).isEmpty()
    assert (
        np.mean([(doc_id in retained_texts) == quality for doc_id, quality in labels])
        > 0.98
    )


def test_deduplication_keeps_first_document_per_cluster(tables):
    texts = collect_texts(tables[1])
    leaders = set(brute_force_components([plain_simhash(text) for _, text in texts]))
    assert len(leaders) < len(texts) and collect_texts(tables[2]) == [
        texts[i] for i in sorted(leaders)
    ]


def test_removes_repeated_spans(tables):
    expected = [
        (doc_id, words)
        for doc_id, words, _ in reference_dedup_words(collect_texts(tables[2]), 13)
        if words
    ]
    assert [
        (doc_id, split_words(text)) for doc_id, text in collect_texts(tables[3])
    ] == expected


def test_mixing_downsamples_and_upsamples_whole_documents(tables):
    before = collect_texts(tables[3])
    after = Counter(collect_texts(tables[4]))
    assert after.keys() < set(before) and set(after.values()) == {1, 2}
    word_counts = [
        sum(len(split_words(text)) for _, text in texts)
        for texts in (before, after.elements())
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)


def test_every_mixed_row_is_packed(spark, tables, data_dir):
    packed = corpus_pipeline.run(spark, data_dir)
    assert_rows_equal(
        packed.select("doc_id", "piece", "start", "length", "token_ids"),
        reference_chunks(collect_texts(tables[4]), 1024),
    )
    assert count_sequences(packed, 1024) == count_sequences(tables[5], 1024)


def test_stages_handle_edge_cases_extra_columns_and_empty_input(spark, data_dir):
    long_text = prose(random.Random(16), 20_000)
    rows = [
        *(
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (None, long_text, "en", "a", 0),
    ]
    rows += [(9, f"Once more: {long_text[:999]}", "en", "a", 0)] * 2 + [
        (8, long_text[:999], "en", "b", 0)
    ]
    docs = with_extra_columns(
        create_small_dataframe(
            spark,
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        )
    )
    # Append synthetic invalid UTF-8 bytes.
    docs = docs.withColumn(
        "text",
        expr("if(doc_id > 7, concat(text, ' ', CAST(x'61ffc2' AS string)), text)"),
    )
    docs = docs.selectExpr(
        "*",
        *(
            f"'mine' AS {name}"
            for name in ("size", "n_removed", "position", "score", "file")
        ),
    )

    def check_stage(stage):
        result = stored(stage(spark, docs, data_dir))
        assert stage(spark, docs.limit(0), data_dir).isEmpty() and not result.isEmpty()
        if stage is not STAGES[-1]:
            assert result.dtypes == docs.dtypes
            assert_extra_columns_preserved(result)

    run_concurrently(spark, check_stage, STAGES)
