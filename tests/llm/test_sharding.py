import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from furrowlake.llm.jobs import document_shards, read_table
from furrowlake.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    with_extra_columns,
)
from tests.support import assert_rows_equal, collect_rows, sample_data_dir


def assert_contiguous_slots(sharded):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(
        shard
        for (shard,) in collect_rows(
            spark.range(40_000).select(shard_for_key("id", [1, 0, 2, 5]))
        )
    )
    assert sizes == pytest.approx({0: 5_000, 2: 10_000, 3: 25_000}, rel=0.05)


@pytest.mark.parametrize(
    ("after", "changed", "share"),
    [([1] * 9, 8, 1 / 9), ([1] * 7 + [3], 7, 0.3 - 1 / 8), ([0] + [1] * 7, 0, 1 / 8)],
)
def test_resharding_only_moves_records_to_or_from_changed_shard(
    spark, after, changed, share
):
    assignments = collect_rows(
        spark.range(20_000).select(shard_for_key("id", 8), shard_for_key("id", after))
    )
    reassigned = [shards for shards in assignments if shards[0] != shards[1]]
    assert all(changed in shards for shards in reassigned)
    assert len(reassigned) / len(assignments) == pytest.approx(share, rel=0.1)


def test_shard_assignment_is_independent_of_key_type(spark):
    shards = spark.range(100).select(
        *(
            shard_for_key(col("id").cast(dtype), 8)
            for dtype in ("int", "long", "string")
        )
    )
    assert all(len(set(row)) == 1 for row in collect_rows(shards))


def test_edge_case_and_duplicate_records_get_unique_deterministic_slots(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((None, text) for text in EDGE_CASE_TEXTS),
        *[(7, "again")] * 30,
        (8, "long " * 200_000),
    ]
    sharded = assign_shards(documents(spark, rows), "doc_id", 3)
    assert_rows_equal(sharded.select("doc_id", "text"), rows)
    assert_contiguous_slots(sharded)
    assert sharded.select("doc_id", "shard").distinct().count() == 10
    assert_rows_equal(
        assign_shards(
            documents(spark, rows[::-1], partitions=5), "doc_id", 3, slice_bits=1
        ),
        sharded,
    )


def test_handles_extra_columns_and_empty_input(spark):
    records = with_extra_columns(documents(spark, [(1, "a")]), "Shard", "slot")
    assert_extra_columns_preserved(assign_shards(records, "odd.`name", 2))
    assert_rows_equal(assign_shards(records.limit(0), "doc_id", 2), [])


@pytest.mark.parametrize("shards", [0, [], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_shard_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("id", shards)


def test_writes_records_to_assigned_shards(spark, tmp_path):
    write_shards(spark.range(100), "id", 4, str(tmp_path / "shards"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")),
        spark.range(100).select("id", shard_for_key("id", 4)),
    )


def test_job_returns_shard_metadata_for_every_document(spark):
    data_dir = sample_data_dir("sf0.01")
    sharded = document_shards(spark, data_dir)
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in collect_rows(texts)
    ]
    assert_rows_equal(sharded.select("doc_id", "size", "text_crc32"), expected)
    assert_contiguous_slots(sharded)
    assert sharded.filter("grown_shard NOT IN (shard, 8)").isEmpty()
