import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from furrowlake.llm.jobs import read_table, source_mix
from furrowlake.llm.mixing import schedule_documents, training_order
from furrowlake.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_extra_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows, sample_data_dir

SCHEMA = "doc_id long, source string, text string"


def targets_by_bisection(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    caps = 2 * np.array([sizes[source] for source in sources])
    weights = np.resize([5, 2, 1], len(sources))
    low, high = 0, caps.sum()
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if np.minimum(mid * weights, caps).sum() < 0.75 * caps.sum()
            else (low, mid)
        )
    return dict(zip(sources, np.minimum(low * weights, caps), strict=True))


def assert_meets_targets(scheduled):
    rows = scheduled.select(
        "source", "size", "source_size", "target", "taken"
    ).collect()
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in {row.source for row in rows}
    }
    for source, target in targets_by_bisection(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        repeat_counts = {row.taken / row.size for row in source_rows if row.size}
        assert repeat_counts <= {0, 1} or repeat_counts <= {1, 2}


def test_job_meets_targets_and_is_deterministic(spark):
    data_dir = sample_data_dir("sf0.01")
    mix = source_mix(spark, data_dir)
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    assert_rows_equal(
        mix.select("doc_id", "size"),
        [(doc_id, len(split_words(text))) for doc_id, text in collect_rows(texts)],
    )
    assert_meets_targets(mix)
    assert collect_rows(source_mix(spark, data_dir)) == collect_rows(mix)


def test_handles_edge_cases_regardless_of_partitioning(spark):
    sources = ["b", None, "", "Z", "￿", "😀"]
    rows = [
        (doc_id, sources[doc_id % 6], EDGE_CASE_TEXTS[doc_id % 7])
        for doc_id in range(84)
    ]
    rows += [
        *[(None, "b", "no id")] * 3,
        *[(1, "Z", "the same row")] * 20,
        (99, "silent", None),
        (100, "long", "w " * 9**5),
    ]
    scheduled = schedule_documents(create_small_dataframe(spark, rows, SCHEMA))
    assert_rows_equal(scheduled.select("doc_id", "source", "text"), rows)
    assert_meets_targets(scheduled)
    assert scheduled.filter("size = 0 AND size(positions) > 0").isEmpty()
    assert_rows_equal(
        schedule_documents(
            create_small_dataframe(spark, rows[::-1], SCHEMA).repartition(5),
            slice_bits=1,
        ),
        scheduled,
    )


def test_training_order_follows_weight_schedules(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "array('early', 'late', 'unlisted')[id % 3] AS source"
    )
    schedules = {"early": [1, 1, 0], "late": [0, 0, 1]}
    scheduled = schedule_documents(docs, schedules, size=lit(1), budget=2 / 3)
    ordered_rows = collect_rows(
        training_order(scheduled).select("source", "epoch", "position")
    )
    sources, epochs, positions = map(np.array, zip(*ordered_rows, strict=True))
    assert (
        positions == pytest.approx(np.arange(4000) + 0.5, abs=1.01)
        and (np.diff(positions) >= 0).all()
    )
    assert (sources == "late").reshape(8, -1).mean(axis=1) == pytest.approx(
        [0] * 4 + [1 / 8, 3 / 8, 5 / 8, 7 / 8], abs=0.01
    )
    assert list(epochs[sources == "early"]) == [0] * 2000 + [1] * 1000


@pytest.mark.parametrize(
    ("budget", "targets"), [(0.5, [10, 20, 70, 0]), (9, [10, 20, 90, 0])]
)
def test_budget_beyond_source_capacity_is_not_allocated(spark, budget, targets):
    docs = create_small_dataframe(
        spark, zip([10, 20, 90, 80], "abcd", strict=True), "doc_id long, source string"
    )
    schedules = [[weight] * 2 for weight in (5, 1, 1, 0)]
    scheduled = schedule_documents(
        docs, schedules, size=col("doc_id"), budget=budget, max_epochs=1
    )
    assert_rows_equal(
        scheduled.select("source", "target"),
        zip("abcd", map(float, targets), strict=True),
    )


def test_meets_targets_with_high_source_cardinality(spark, slicing):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "nullif(hex(id % 300), '7') AS source"
    )
    assert_meets_targets(schedule_documents(docs, size=col("doc_id") % 17))


def test_handles_extra_columns_and_empty_input(spark):
    docs = with_extra_columns(
        create_small_dataframe(spark, [(1, "a", "b c")], SCHEMA),
        "size",
        "Target",
        "rate",
        "ahead",
        "position",
        "epoch",
    )
    assert_extra_columns_preserved(training_order(schedule_documents(docs)))
    assert_rows_equal(training_order(schedule_documents(docs.limit(0))), [])


@pytest.mark.parametrize(
    "schedules", [[], [[1]], [[1, -1]], {"a": [1, 1], "c": [1, 1, 1]}]
)
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(ValueError, match="Schedules"):
        schedule_documents(
            create_small_dataframe(spark, [(1, "a", "b"), (2, "c", "d")], SCHEMA),
            schedules,
        )
