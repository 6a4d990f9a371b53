"""Compare operators with pure-Python references on random rows with a hot key, null keys and null values."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_seconds, when

from furrowlake.operators.graph import connected_components, page_rank
from furrowlake.operators.joins import as_of_join, lookup_join, trailing_sums
from furrowlake.operators.layout import build_day_filter
from furrowlake.operators.ordered import (
    HOT_KEY_ROWS_SETTING,
    SLICE,
    SkewAwareWindow,
    lead_value,
    max_before,
    lag_value,
    sum_before,
)
from furrowlake.operators.pairs import find_frequent_pairs
from furrowlake.operators.quality import (
    filter_valid_rows,
    filter_invalid_rows,
    rule_counts,
)
from furrowlake.operators.ranks import exact_median, top_per_group
from furrowlake.operators.sieve import KeySieve
from furrowlake.session import configured, create_small_dataframe
from tests.brute_force import components_of, solve_page_rank
from tests.support import assert_rows_equal, at, collect_rows

KEYS = ["hot", "hot", "hot", "a", "b", "", None]
RULES = {"has_id": "id IS NOT NULL", "in_range": "amount BETWEEN 0 AND 10"}


@pytest.fixture
def chance():
    return random.Random(11)


def minute(number):
    return at("2026-01-01") + timedelta(minutes=number)


def test_rules_split_valid_and_invalid_rows_and_treat_null_as_failure(spark):
    df = create_small_dataframe(
        spark,
        [(1, 0.0), (2, None), (None, float("nan")), (None, 10.0)],
        "id int, amount double",
    )
    assert_rows_equal(filter_valid_rows(df, RULES), [(1, 0.0)])
    assert_rows_equal(
        filter_invalid_rows(df, RULES, reasons="why"),
        [
            (2, None, "in_range"),
            (None, float("nan"), "has_id,in_range"),
            (None, 10.0, "has_id"),
        ],
    )
    assert_rows_equal(rule_counts(df, RULES), [("has_id", 2, 2), ("in_range", 2, 2)])


def test_lookup_matches_null_keys(spark):
    df = create_small_dataframe(spark, [(None,), ("",), ("a",)], "key string")
    lookup_df = create_small_dataframe(
        spark, [(None, 1), ("", 2)], "key string, value int"
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"]), [(None, 1), ("", 2), ("a", None)]
    )


def test_skew_aware_window_computes_lag_lead_and_running_aggregates(
    spark, slicing, chance
):
    # Adjacent positions this large are equal as doubles; slicing must tolerate the precision loss.
    positions = [*chance.sample(range(-500, 500), 200), *range(2**62, 2**62 + 20)]
    rows = [
        (chance.choice(KEYS), position, chance.choice([None, *range(5)]))
        for position in sorted(positions)
    ]
    expected = []
    for key in set(KEYS):
        key_rows = [row for row in rows if row[0] == key]
        padded = [None, *(value for _, _, value in key_rows), None]
        for index, row in enumerate(key_rows):
            preceding = [value for value in padded[: index + 1] if value is not None]
            expected.append(
                (
                    *row,
                    padded[index],
                    padded[index + 2],
                    max(preceding, default=None),
                    sum(preceding),
                )
            )

    df = create_small_dataframe(
        spark, chance.sample(rows, len(rows)), "key string, position bigint, value int"
    )
    window_exprs = {
        "a": lag_value("value"),
        "b": lead_value("value"),
        "c": max_before("value"),
        "d": sum_before("value"),
    }
    assert_rows_equal(
        SkewAwareWindow(df, ["key"], ["position"]).scan(df, **window_exprs), expected
    )


def test_hot_key_is_split_into_bounded_slices(spark):
    df = spark.range(60_000).select(
        when(col("id") % 3 > 0, col("id")).alias("key"), F.pow("id", 3).alias("x")
    )
    with configured(spark, {HOT_KEY_ROWS_SETTING: 1000}):
        sliced_df = SkewAwareWindow(df, ["key"], ["x"]).sliced(df)
    assert (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] <= 1000
    )


@pytest.mark.parametrize(
    ("keys", "hot_key_rows"), [(1, 1000), (5000, 8)], ids=["one key", "very many keys"]
)
def test_rows_with_tied_timestamps_are_split_into_bounded_slices(
    spark, keys, hot_key_rows
):
    time_col = lit(at("2026-01-01 00:00:00.000001")).alias("time")
    df = spark.range(60_000).select(
        (col("id") % keys).alias("key"), time_col, F.hex("id").alias("name")
    )
    with configured(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        sliced_df = SkewAwareWindow(df, ["key"], ["time", "name"]).sliced(df)
    assert (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        <= hot_key_rows
    )


def test_day_filter_covers_target_days_and_skips_large_gaps(spark):
    days_df = spark.range(-50, 500).select(
        "id", timestamp_seconds(col("id") * 86_400 + 86_399).alias("time")
    )
    target_df = days_df.filter("id = -3 OR id > 300 AND id % 2 = 0")
    matched_days = {
        day
        for day, _ in collect_rows(days_df.filter(build_day_filter(target_df, "time")))
    }
    assert {-3, *range(302, 500, 2)} <= matched_days <= {-3, *range(302, 499)}
    assert days_df.filter(build_day_filter(days_df.limit(0), "time")).isEmpty()


def test_as_of_join(spark, slicing, chance):
    left_rows = [
        (chance.choice(KEYS), chance.choice([None, *map(minute, range(60))]))
        for _ in range(150)
    ]
    right_rows = [
        (chance.choice(KEYS), minute(chance.randrange(60)), chance.randrange(9))
        for _ in range(80)
    ]

    def lookup_as_of(key, time):
        candidates = [
            row[1:]
            for row in right_rows
            if key is not None and time and row[0] == key and row[1] <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of_join(
        create_small_dataframe(spark, left_rows, "key string, time timestamp"),
        create_small_dataframe(
            spark, right_rows, "key string, since timestamp, price int"
        ),
        ["key"],
        at="time",
        known_from="since",
        values=["since", "price"],
    )
    assert_rows_equal(joined_df, [(*row, *lookup_as_of(*row)) for row in left_rows])


def test_trailing_sums_include_window_start_and_exclude_window_end(
    spark, slicing, chance
):
    span = timedelta(minutes=10)
    points = [
        (chance.choice(KEYS[:-1]), minute(chance.randrange(60)), chance.randrange(9))
        for _ in range(150)
    ]

    def sum_window(key, end):
        return sum(
            amount
            for point_key, time, amount in points
            if point_key == key and end - span <= time < end
        )

    df = create_small_dataframe(spark, points, "key string, time timestamp, amount int")
    sums_df = trailing_sums(
        df,
        df,
        ["key"],
        at="time",
        point_time="time",
        amounts={"t": col("amount")},
        span=span,
    )
    assert_rows_equal(
        sums_df,
        [(key, time, amount, sum_window(key, time)) for key, time, amount in points],
    )


def test_exact_median(spark, slicing, chance):
    rows = [(chance.choice(KEYS), float(chance.randrange(30))) for _ in range(120)] + [
        ("pair", 1.0),
        ("pair", 2.0),
    ]
    keys = {key for key, _ in rows}
    expected = [
        (key, statistics.median(value for row_key, value in rows if row_key == key))
        for key in keys
    ]
    df = create_small_dataframe(
        spark, [*rows, ("hot", None)], "key string, value double"
    )
    assert_rows_equal(exact_median(df, ["key"], "value"), expected)


def test_top_per_group(spark):
    df = create_small_dataframe(
        spark, [(None, 1), (None, 3), (None, 2), ("a", 5)], "key string, value int"
    )
    assert_rows_equal(
        top_per_group(df, ["key"], [desc("value")], 2),
        [(None, 3, 1), (None, 2, 2), ("a", 5, 1)],
    )


@pytest.mark.parametrize(
    ("support", "small_basket"), [(1, 4), (3, 0), (3, 4), (3, 1000)]
)
def test_frequent_pairs(spark, chance, support, small_basket):
    baskets = [chance.sample(range(25), chance.randint(1, 9)) for _ in range(40)] + [
        range(300),
        range(280),
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        create_small_dataframe(spark, basket_items, "basket int, item int"),
        support,
        small_basket,
    )
    assert_rows_equal(
        pairs_df, [(*pair, count) for pair, count in counts.items() if count >= support]
    )


def test_connected_components_follow_long_chains(spark, chance):
    chain = chance.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(500, 560)),
        (700, 700),
        (801, 800),
    ]
    expected = [
        (node, component_id)
        for node, component_id in components_of(edges).items()
        if node != component_id
    ]
    assert_rows_equal(
        connected_components(create_small_dataframe(spark, edges * 2, "a int, b int")),
        expected,
    )


def test_page_rank_is_within_tolerance(spark, chance):
    weights = Counter(
        (chance.randrange(20), chance.choice([0, chance.randrange(30)]))
        for _ in range(80)
    )
    # A closed cycle is the slowest part of the graph to converge.
    weights.update({(1, 31): 5, (31, 32): 1, (32, 31): 1})
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_small_dataframe(spark, rows, "source int, target int, weight int")
    actual = dict(
        collect_rows(page_rank(spark.range(35).selectExpr("int(id) AS node"), edges_df))
    )
    expected = solve_page_rank(range(35), weights)
    np.testing.assert_allclose(
        [actual[node] for node in expected], list(expected.values()), rtol=5e-4
    )


@pytest.mark.parametrize("words", [1, 1 << 16])
def test_key_sieve_splits_rows_by_key_without_overlap_or_loss(spark, words):
    keys = [None, *range(200)]
    df = create_small_dataframe(
        spark, [(key, copy) for key in keys for copy in range(2)], "key int, copy int"
    )
    key_filter = KeySieve(
        create_small_dataframe(spark, [(None,), (7,), (7,)], "key int"), ["key"], words
    )
    matched, unmatched = (
        Counter(key for key, _ in collect_rows(split_df))
        for split_df in (key_filter.caught(df), key_filter.missed(df))
    )
    assert {None, 7} <= matched.keys() and len(matched) < 20
    assert matched.keys().isdisjoint(unmatched)
    assert matched + unmatched == Counter(keys * 2)
