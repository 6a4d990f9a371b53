"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql.functions import col, desc, when

from furrowlake.gold.customers import exported_customer_view
from furrowlake.operators.joins import lookup_join
from furrowlake.operators.ranks import top_per_group
from furrowlake.operators.sieve import KeySieve
from furrowlake.session import configured
from furrowlake.silver.events import read_exported_events
from tests.support import sample_data_dir


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        yield explain


def test_scan_pushes_down_filters_prunes_columns_and_parses_timestamps_once(
    spark, plan_of
):
    plan = plan_of(
        read_exported_events(spark, sample_data_dir("sf0.001"))
        .filter("event_type = 'purchase'")
        .select("event_ts")
    )
    assert "EqualTo(event_type,purchase)" in plan and "IsNotNull(customer_id)" in plan
    assert (
        "ReadSchema: struct<event_ts:string,customer_id:string,event_type:string>"
        in plan
    )
    assert plan.count("try_cast") == 1


def test_customer_view_shuffles_only_partial_aggregates(spark, plan_of):
    plan = plan_of(exported_customer_view(spark, sample_data_dir("sf0.001")))
    shuffle_inputs = re.findall(r"Exchange .*\n(.*)", plan)
    assert len(shuffle_inputs) == 3 and all(
        "partial_" in node for node in shuffle_inputs
    )


def test_key_sieve_shuffles_only_its_bitmap(spark, plan_of):
    plan = plan_of(KeySieve(spark.range(10), ["id"]).caught(spark.range(10**12)))
    (shuffle_input,) = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert "partial_bit_or" in shuffle_input


def test_downstream_join_shuffles_only_prefiltered_rows(spark, plan_of):
    prefiltered_df = KeySieve(spark.range(10), ["id"]).caught(spark.range(10**12))
    plan = plan_of(prefiltered_df.join(spark.range(5), "id", "left_anti"))
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")


def test_top_per_group_applies_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit",
        plan_of(top_per_group(df, ["key"], [desc("id")], 5)),
    )


def test_lookup_join_splits_skewed_partition_across_tasks(spark, plan_of):
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", when(col("id") % 10 == 0, col("id"))
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with configured(spark, low_skew_thresholds):
        joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)
