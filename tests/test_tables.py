from dataclasses import replace
from functools import partial
from itertools import pairwise
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.types import StructType

from furrowlake import run_flows
from furrowlake.audits.row_counts import count_rows
from furrowlake.session import configured, get_shared_dir, create_small_dataframe
from furrowlake.silver.events import curated_events_table
from furrowlake.storage.folders import Folder
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import append_flow
from tests.support import assert_rows_equal, list_data_files, collect_rows


def test_append_once_is_idempotent(spark, lake):
    df = spark.range(3)
    table = lake.silver.table("numbers").declare(df.schema)
    first_batch, replayed_batch, other_batch = (
        table.append_once(df, token) for token in ("a", "a", "b")
    )
    assert first_batch == replayed_batch != other_batch
    assert table.read().count() == 6


def test_retry_completes_interrupted_append(spark, lake, monkeypatch):
    df = spark.range(8).withColumn("part", col("id") % 4)
    original_move = Folder.move
    table = lake.silver.table("numbers", partition_by="part").declare(df.schema)

    def failing_move(folder, name, new_name):
        if new_name.startswith("part=2"):
            raise ConnectionError
        original_move(folder, name, new_name)

    def copy_new_rows():
        run_flows([append_flow(table.stream(), lake.gold.table("copy"), lake.meta)])

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Folder, "move", failing_move)
        table.append_once(df, "batch")
    copy_new_rows()
    table.append_once(df, "batch")
    copy_new_rows()
    assert_rows_equal(table.read(), df)
    assert_rows_equal(lake.gold.table("copy").read(), df)


def test_partition_values_with_special_characters_round_trip(spark, lake):
    values = [
        "a/b",
        "a=b",
        "100%",
        "%2F",
        "it's",
        "back\\slash",
        " padded ",
        "IOS",
        "ios",
        "007",
        "a+b",
        "${x}",
        "[*]",
    ]
    df = create_small_dataframe(
        spark, enumerate([*values, "", None]), "id int, channel string"
    )
    table = lake.bronze.table("events", partition_by="channel").declare(df.schema)
    batch = table.append_once(df, "batch")
    assert_rows_equal(table.read(), enumerate([*values, None, None]))
    assert_rows_equal(table.read_batch(batch), enumerate([*values, None, None]))
    assert_rows_equal(table.read().filter(col("channel") == "a/b"), [(0, "a/b")])


def test_clustered_table_files_have_disjoint_ranges(spark, lake):
    df = spark.range(4000).select((col("id") * 7919 % 4000).alias("position"))
    table = lake.silver.table("clustered", cluster_by=["position"]).declare(df.schema)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        table.append_once(df, "batch")
    file_stats_df = (
        table.read()
        .groupBy("_metadata.file_name")
        .agg(F.min("position"), F.max("position"))
    )
    ranges = sorted(row[1:] for row in collect_rows(file_stats_df))
    assert len(ranges) > 1 and all(
        previous[1] < current[0] for previous, current in pairwise(ranges)
    )


def test_schema_evolution_adds_columns_and_widens_types_without_rewrite(spark, lake):
    narrow_df = create_small_dataframe(spark, [(1, 0.5)], "amount int, weight float")
    table = lake.silver.table("stock").declare(narrow_df.schema)
    table.append(narrow_df)
    files_before = list_data_files(lake)
    table.declare(StructType.fromDDL("amount bigint, weight double, lot string"))
    assert table.read().dtypes == [
        ("amount", "bigint"),
        ("weight", "double"),
        ("lot", "string"),
    ]
    assert collect_rows(table.read()) == [(1, 0.5, None)]
    assert list_data_files(lake) == files_before


def test_refresh_overwrites_view(spark, lake):
    assert [
        lake.refresh_view("numbers", spark.range(size)).count() for size in (5, 2, 0)
    ] == [5, 2, 0]


def test_newly_registered_table_discovers_existing_files(spark, lake):
    df = spark.range(4).withColumn("part", col("id") % 2)
    lake.silver.table("numbers", partition_by="part").declare(df.schema).append_once(
        df, "batch"
    )
    reopened_lake = replace(lake, prefix=f"again_{lake.prefix}")
    assert_rows_equal(
        reopened_lake.silver.table("numbers", partition_by="part")
        .declare(df.schema)
        .read(),
        df,
    )


def test_row_count_audit_includes_only_streaming_and_materialized_tables(spark, lake):
    for kind, size in zip(TableKind, (1, 0, 3, 4), strict=True):
        lake.silver.table(kind.name.lower(), kind).refresh(spark.range(size))
    spark.range(5).createOrReplaceTempView(f"{lake.prefix}view")
    expected = [
        (f"{lake.prefix}silver.streaming", 0),
        (f"{lake.prefix}silver.materialized", 3),
    ]
    assert_rows_equal(count_rows(spark, "spark_catalog", lake.schema_pattern), expected)
    assert_rows_equal(count_rows(spark, "spark_catalog", "nothing' OR '%"), [])


def test_commit_uses_two_renames_regardless_of_file_count(spark, lake):
    df = spark.range(50, numPartitions=50)
    table = lake.silver.table("numbers").declare(df.schema)
    with patch.object(table.folder, "move", wraps=table.folder.move) as move_spy:
        table.append_once(df, "batch")
    assert (move_spy.call_count, len(list_data_files(lake))) == (2, 50)


def test_high_volume_event_day_is_clustered_by_customer(spark, lake):
    df = spark.range(8000).select(
        timestamp_seconds("id").alias("event_ts"),
        (col("id") % 400).alias("customer_id"),
    )
    table = curated_events_table(lake).declare(df.schema)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        table.append(df)
    spans_df = (
        table.read()
        .groupBy("_metadata.file_name")
        .agg(F.max("customer_id") - F.min("customer_id"))
    )
    assert max(span for _, span in collect_rows(spans_df)) < 100


def test_config_is_restored_after_overlapping_contexts(spark):
    first, second = (
        configured(spark, {"made.up.setting": value}) for value in ("first", "second")
    )
    observed_values = []
    for step in (
        first.__enter__,
        second.__enter__,
        *(partial(context.__exit__, None, None, None) for context in (first, second)),
    ):
        step()
        observed_values.append(spark.conf.get("made.up.setting", None))
    assert observed_values == ["first", "second", "second", None]


def test_intermediate_results_use_configured_checkpoint_dir(spark, lake):
    assert lake.root.startswith(
        Folder(spark, spark.conf.get("spark.checkpoint.dir")).path
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
