"""Score document quality as the fraction of text in good lines, estimated by a conditional random field (CRF).

The CRF is trained on a bounded sample of labelled documents. Scoring then takes a single pass with no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, size, split, xxhash64

from furrowlake.llm.arrays import as_lists, list_sizes, map_texts
from furrowlake.llm.chain_crf import ChainCrf, Lines, fit_chain_crf
from furrowlake.llm.frames import pack_row_struct, stored, unpack_row_struct
from furrowlake.llm.line_features import FEATURES, extract_line_features

THRESHOLD = 0.3


def _extract_line_features(texts: pa.Array) -> pa.Array:
    """Return one flat list per text, holding each line's length followed by its features."""
    features, line_lengths, line_counts = extract_line_features(texts)
    return as_lists(
        np.column_stack([line_lengths, features]).ravel(),
        line_counts * (1 + len(FEATURES)),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 5_000,
    max_lines: int = 100_000,
    seed: int = 0,
) -> ChainCrf:
    """Train a model on ``text`` from ``docs`` and ``quality`` (0 or 1) from ``labels``, joined on ``doc_id``.

    Training uses a random sample of at most ``max_documents`` whole documents and ``max_lines`` total lines, which
    bounds the data broadcast and collected. Null or conflicting labels, null ids and null texts are ignored, and
    rows are deduplicated. With no training examples, the model gives every line a probability of 0.5.
    """
    sample_key = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_documents)
    )
    examples = stored(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumns(
            {
                "example": xxhash64(sample_key, "text"),
                "lines": size(split("text", "\n")),
            }
        )
        .filter(col("lines").between(1, max_lines))
        .distinct()
    )
    within_limits = (
        examples.select("example", "lines")
        .orderBy("example")
        .limit(max_documents)
        .select(
            "example",
            F.sum("lines").over(Window.orderBy("example")).alias("lines_so_far"),
        )
        .filter(col("lines_so_far") <= max_lines)
    )
    features_col = map_texts("text", _extract_line_features, "array<double>").alias(
        "values"
    )
    sample = (
        examples.join(broadcast(within_limits), "example")
        .select("example", "label", features_col)
        .toArrow()
    )
    if not len(sample):
        return ChainCrf.neutral(len(FEATURES))
    sample = sample.sort_by("example")
    values = sample["values"].combine_chunks()
    matrix = values.flatten().to_numpy().reshape(-1, 1 + len(FEATURES))
    lines = Lines(matrix[:, 1:], matrix[:, 0], list_sizes(values) // matrix.shape[1])
    return fit_chain_crf(lines, sample["label"].to_numpy())


def _score_texts(texts: pa.Array, model: ChainCrf) -> pa.Array:
    lines = Lines(*extract_line_features(texts))
    line_scores = model.marginals(lines)
    scores = np.clip(lines.sums(lines.shares() * line_scores), 0, 1)
    return pa.StructArray.from_arrays(
        [scores, as_lists(line_scores.astype(np.float32), lines.counts)],
        ["score", "lines"],
    )


def _quality_score_column(model: ChainCrf) -> Column:
    return map_texts(
        "text",
        partial(_score_texts, model=model),
        "struct<score: double, lines: array<float>>",
    )


def score_quality(
    docs: DataFrame, model: ChainCrf, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least ``threshold``) and per-line ``line_scores``.

    A line's score is the probability that it is good; the document score is the mean weighted by line length. Scores
    depend only on the full ``text``, so identical texts score the same. Null or blank text scores 0. All rows and
    columns are kept, but the new columns overwrite input columns of the same name. Empty input gives empty output.
    """
    scored = pack_row_struct(docs, verdict=_quality_score_column(model)).selectExpr(
        "row", "verdict.score", "verdict.lines AS line_scores"
    )
    predicted = (col("score") >= threshold).cast("int")
    return unpack_row_struct(
        scored.withColumn("predicted", predicted), "score", "predicted", "line_scores"
    )


def drop_low_quality(
    docs: DataFrame, model: ChainCrf, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the rows for which ``score_quality`` predicts 1, without modifying them."""
    return docs.filter(_quality_score_column(model)["score"] >= threshold)
