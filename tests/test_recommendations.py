import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

from furrowlake.models.recommendations import recommend
from furrowlake.session import create_small_dataframe
from tests.measures import count_shuffled_rows
from tests.support import assert_rows_equal, at

START, CUTOFF = at("2026-01-01"), at("2026-04-01")


def make_browsing_events(spark, paths):
    rows = [
        (customer, START + timedelta(seconds=step), product, "view_product")
        for customer, path in enumerate(paths)
        for step, product in enumerate(path)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "customer_id int, event_ts timestamp, product_id int, event_type string",
    )


def test_matches_brute_force_with_low_ranked_edges_ties_and_popularity_fallback(spark):
    rng = random.Random(7)
    transitions = defaultdict(Counter)
    expected = []
    # Product 0 links to products 1-99. One customer has viewed all but the last five, and two have no transitions.
    paths = [[0, target] for target in range(1, 100)] + [
        [*range(95)],
        [200],
        [201, 201],
    ]
    paths += [rng.choices(range(30), k=rng.randrange(1, 15)) for _ in range(60)]
    for left, right in (
        pair for path in paths for pair in pairwise(path) if pair[0] != pair[1]
    ):
        transitions[left][right] += 1
        transitions[right][left] += 1
    customer_counts = Counter(product for path in paths for product in set(path))
    popular = sorted(
        customer_counts, key=lambda product: (-customer_counts[product], product)
    )
    for customer, path in enumerate(paths):
        scores = {product: 1 / rank for rank, product in enumerate(popular, 1)}
        for source, view_count in Counter(path).items():
            for target, weight in transitions[source].items():
                scores[target] = max(
                    scores[target],
                    1
                    + math.log1p(view_count)
                    * (weight / (transitions[source].total() + 20)),
                )
        top_products = sorted(
            scores.keys() - path,
            key=lambda product: (-round(scores[product], 12), product),
        )[:3]
        expected += [
            (customer, rank, product, scores[product])
            for rank, product in enumerate(top_products, 1)
        ]
    assert_rows_equal(
        recommend(make_browsing_events(spark, paths), CUTOFF, count=3), expected
    )


def test_shuffled_rows_grow_at_most_linearly_with_history_length(spark):
    def measure_shuffled_rows(history_length):
        rng = random.Random(8)
        events_df = make_browsing_events(
            spark, [rng.sample(range(400), history_length) for _ in range(100)]
        )
        return count_shuffled_rows(lambda: recommend(events_df, CUTOFF))

    assert measure_shuffled_rows(100) < 4 * measure_shuffled_rows(25)
