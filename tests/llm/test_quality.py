import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from furrowlake.llm import quality
from furrowlake.llm.chain_crf import ChainCrf, Lines, forward_backward, score_gradients
from furrowlake.llm.jobs import (
    is_held_out,
    fit_quality_model,
    quality_scores,
    read_table,
)
from furrowlake.llm.line_features import FEATURES, extract_line_features
from furrowlake.llm.quality import drop_low_quality, score_quality, train_quality_model
from furrowlake.session import create_small_dataframe
from tests.brute_force import area_under_roc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_extra_columns,
)
from tests.support import assert_rows_equal, collect_rows, sample_data_dir


def junk(chance: random.Random, words: int) -> str:
    """Generate synthetic low-quality text: uppercase words separated by exclamation marks."""
    return prose(chance, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(6)
    generators_by_label = [[prose, junk, junk, junk], [prose] * 4]
    texts = [
        "\n".join(
            generate(rng, rng.randint(5, 40))
            for generate in rng.sample(generators_by_label[i % 2], 4)
        )
        for i in range(200)
    ]
    labels = [
        *((i, i % 2) for i in range(200)),
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (200, 1),
        (999, 0),
    ]
    docs = documents(
        spark, [*enumerate(texts), (3, texts[3]), (200, None), (None, "no id")]
    )
    return with_extra_columns(docs, "quality", "lines"), create_small_dataframe(
        spark, labels, "doc_id long, quality int"
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples)


@pytest.mark.parametrize("agreement", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(agreement):
    chains = [np.random.default_rng(size).normal(0, 2, size) for size in (3, 1, 7, 2)]
    expected = []
    for log_odds in chains:
        labellings = np.array(list(product([0, 1], repeat=len(log_odds))))
        matches_previous = np.diff(labellings, prepend=-1) == 0
        weights = np.exp(
            labellings @ log_odds + agreement * matches_previous.sum(axis=1)
        )
        expected.append(
            np.array([weights @ labellings, weights @ matches_previous]) / weights.sum()
        )
    assert np.allclose(
        forward_backward(np.concatenate(chains), np.array([3, 1, 7, 2]), agreement),
        np.hstack(expected),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lines = Lines(rng.normal(size=(9, 2)), rng.integers(1, 50, 9), np.array([5, 1, 3]))
    weights = rng.normal(size=8)

    def compute_scores(weights):
        return lines.sums(
            lines.shares() * ChainCrf(np.zeros(2), np.ones(2), weights).marginals(lines)
        )

    expected = [
        (compute_scores(weights + delta) - compute_scores(weights - delta)) / 2e-6
        for delta in np.eye(8) * 1e-6
    ]
    assert np.allclose(
        score_gradients(lines, ChainCrf.neutral(2).inputs(lines), weights).T,
        expected,
        atol=1e-6,
    )


def test_extracts_features_per_line():
    features, lengths, counts = extract_line_features(
        pa.array(["Él él él él 12,\r\n\n##", "##\n##"])
    )
    assert list(lengths) == [11, 0, 2, 2, 2] and list(counts) == [3, 2]
    features_by_name = dict(zip(FEATURES, features.T.tolist(), strict=True))
    expected_first_line = {
        "capitals": 1 / 11,
        "digits": 2 / 11,
        "stuttered_words": 0.4,
        "repeated_word_pairs": 0.2,
        "ends_with_pause": 1,
    }
    assert {name: features_by_name[name] for name in expected_first_line} == {
        name: [value, 0, 0, 0, 0] for name, value in expected_first_line.items()
    }
    assert features_by_name["symbols"] == [0, 0, 1, 1, 1] and features_by_name[
        "repeats_earlier_line"
    ] == [0, 0, 0, 0, 1]


def test_learns_line_quality_from_document_labels(spark, model):
    rng = random.Random(7)
    lines = [generate(rng, 30) for generate in [prose] * 4 + [junk] * 3 + [prose] * 4]
    (row,) = score_quality(documents(spark, [(1, "\n".join(lines))]), model).collect()
    assert (
        min(row.line_scores[:3] + row.line_scores[-3:])
        > 0.5
        > max(row.line_scores[4:7])
    )
    assert row.score == pytest.approx(
        np.average(
            row.line_scores, weights=[len(line.replace(" ", "")) for line in lines]
        )
    )


def test_scores_edge_case_texts(spark, model):
    rng = random.Random(8)
    long_text = "\n".join(prose(rng, 20) for _ in range(5000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (None, long_text),
        (8, f"{long_text[:5000]}\n{junk(rng, 20_000)}"),
    ]
    docs = with_extra_columns(documents(spark, rows), "Score", "predicted")
    scored = score_quality(docs, model)
    scores = dict(collect_rows(scored.select("text", "score")))
    assert [scores[text] for text in EDGE_CASE_TEXTS[:3]] == [0, 0, 0] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[long_text] > 0.9 and scores[rows[-1][1]] < 0.3
    assert_rows_equal(
        scored.select("doc_id", "text", "predicted"),
        [(*row, scores[row[1]] >= 0.3) for row in rows],
    )
    assert_rows_equal(
        drop_low_quality(docs, model).select("doc_id", "text"),
        [row for row in rows if scores[row[1]] >= 0.3],
    )
    assert_extra_columns_preserved(scored)
    assert_rows_equal(score_quality(docs.limit(0), model), [])


def test_empty_training_set_yields_neutral_score(spark, examples):
    docs, labels = examples
    for model in (
        train_quality_model(docs.limit(0), labels),
        train_quality_model(docs, labels.limit(0)),
    ):
        assert_rows_equal(
            score_quality(documents(spark, [(1, "a\nb")]), model).select("score"),
            [(0.5,)],
        )


@pytest.mark.parametrize(
    ("bounds", "used"),
    [({}, 199), ({"max_documents": 30}, 30), ({"max_lines": 50}, 12)],
)
def test_training_sample_respects_size_limits(examples, monkeypatch, bounds, used):
    monkeypatch.setattr(quality, "fit_chain_crf", lambda lines, labels: len(labels))
    assert used - 1 <= train_quality_model(*examples, **bounds) <= used


def test_held_out_accuracy_and_auc_meet_thresholds(spark):
    data_dir = sample_data_dir("sf0.1")
    held_out = (
        quality_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    labels, scores, predicted = zip(
        *collect_rows(held_out.select("quality", "score", "predicted")), strict=True
    )
    assert (
        np.mean(np.equal(labels, predicted)) > 0.98
        and area_under_roc(np.equal(labels, 1), scores) > 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    docs = read_table(spark, data_dir, "documents")
    flipped_label = F.abs(col("quality") - is_held_out().cast("int"))
    read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert np.array_equal(
        fit_quality_model(docs, data_dir).weights,
        fit_quality_model(docs.repartition(3), str(tmp_path)).weights,
    )
