from collections import defaultdict

import numpy as np
import pytest

from furrowlake.llm.cross_polytope import CrossPolytopeTables, hadamard
from furrowlake.llm.jobs import embedding_neighbours, read_table
from furrowlake.llm.neighbours import SearchConfig, nearest_neighbours
from furrowlake.session import create_small_dataframe
from tests.llm.corpus import with_extra_columns
from tests.support import assert_rows_equal, collect_rows, sample_data_dir

SCHEMA = "vec_id long, embedding array<float>"


def check_and_compute_recall(result, vectors, k: int) -> float:
    """Validate ranks and scores, and return recall@k against an exact search."""
    ids, matrix = map(
        np.array,
        zip(*sorted(collect_rows(vectors.select("vec_id", "embedding"))), strict=True),
    )
    matches_by_query, hits = defaultdict(list), 0
    for query_id, *entry in sorted(collect_rows(result)):
        matches_by_query[query_id].append(entry)
    assert list(matches_by_query) == list(ids[ids % 20 == 0])
    for query_id, entry in matches_by_query.items():
        exact_scores = dict(
            zip(ids, (matrix * matrix[ids == query_id]).sum(axis=1), strict=True)
        )
        del exact_scores[query_id]
        ranks, neighbours, scores = zip(*entry, strict=True)
        assert ranks == tuple(range(1, k + 1)) and scores == pytest.approx(
            [exact_scores[vec_id] for vec_id in neighbours], abs=1e-12
        )
        assert list(neighbours) == sorted(
            set(neighbours), key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )
        hits += len(
            set(neighbours)
            & set(
                sorted(
                    exact_scores, key=lambda vec_id: (-exact_scores[vec_id], vec_id)
                )[:k]
            )
        )
    return hits / (k * len(matches_by_query))


def test_fast_transform_matches_hadamard_matrix():
    indices = np.arange(16)
    assert np.allclose(
        hadamard(np.eye(16)), (-1.0) ** np.bitwise_count(indices[:, None] & indices) / 4
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (5, 4), (5, 9), (64, 8)])
def test_probes_start_at_primary_bucket_and_cover_all_buckets(dimensions, bits):
    tables = CrossPolytopeTables(dimensions, 2, bits, 0)
    vectors = np.random.default_rng(0).normal(size=(20, dimensions))
    all_probes = tables.probes(vectors, 2**bits)
    assert (np.sort(all_probes.reshape(20, -1)) == np.arange(2 * 2**bits)).all()
    assert (all_probes[:, :, :1] == tables.probes(vectors * 2.0**70, 1)).all()


def test_job_reaches_90_percent_recall(spark):
    data_dir = sample_data_dir("sf0.1")
    assert (
        check_and_compute_recall(
            embedding_neighbours(spark, data_dir),
            read_table(spark, data_dir, "embeddings"),
            20,
        )
        >= 0.9
    )


@pytest.fixture(scope="module")
def uneven(spark):
    """Return vectors with widely varying norms, a third of which are identical."""
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
    matrix[::3] = 9 * matrix[0]
    return create_small_dataframe(spark, enumerate(matrix.tolist()), SCHEMA)


def test_maintains_recall_with_varying_norms_and_bucket_skew(uneven):
    result = nearest_neighbours(
        uneven,
        uneven.filter("vec_id % 20 = 0"),
        10,
        SearchConfig(tables=4, bucket_rows=32, tile_rows=40),
    )
    assert check_and_compute_recall(result, uneven, 10) >= 0.95


def test_result_is_independent_of_tables_per_pass(uneven):
    queries = uneven.filter("vec_id % 20 = 0")
    single_pass, multi_pass = (
        nearest_neighbours(
            uneven, queries, 5, SearchConfig(tables=5, tables_per_pass=n)
        )
        for n in (5, 2)
    )
    assert_rows_equal(multi_pass, single_pass)


def test_duplicate_vectors_return_lowest_ids_excluding_self(spark):
    duplicates = create_small_dataframe(
        spark, [(vec_id, [3.0, 4.0]) for vec_id in range(200)], SCHEMA
    )
    neighbours_by_query = {
        query_id: [vec_id for vec_id in range(4) if vec_id != query_id][:3]
        for query_id in range(200)
    }
    expected = [
        (query_id, rank, vec_id, 25.0)
        for query_id, ids in neighbours_by_query.items()
        for rank, vec_id in enumerate(ids, 1)
    ]
    assert_rows_equal(nearest_neighbours(duplicates, duplicates, 3), expected)


def test_queries_outside_tuning_sample_return_k_neighbours(uneven):
    config = SearchConfig(recall=0.01, tables=1, bucket_rows=4, sample_queries=1)
    assert (
        check_and_compute_recall(
            nearest_neighbours(uneven, uneven.filter("vec_id % 20 = 0"), 10, config),
            uneven,
            10,
        )
        > 0
    )


def test_handles_edge_cases_ties_and_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1, 1]),
        (0, [1, 2]),
        (3, [2, 0]),
        (2, [2]),
        (2, [1, 9]),
        *[(1, [-1, -2])] * 2,
    ]
    vectors = with_extra_columns(
        create_small_dataframe(spark, rows, SCHEMA), "id", "vector", "score"
    )
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10 OR vec_id IS NULL")
    )
    assert_rows_equal(result, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -5.0)])


def test_double_vectors_keep_precision_with_float_queries(spark):
    vectors = create_small_dataframe(
        spark, [(1, [1.0]), (2, [1 + 2.0**-40])], SCHEMA.replace("float", "double")
    )
    result = nearest_neighbours(
        vectors, create_small_dataframe(spark, [(0, [1.0, 7.0])], SCHEMA)
    )
    assert sorted(collect_rows(result)) == [(0, 1, 2, 1 + 2.0**-40), (0, 2, 1, 1.0)]


@pytest.mark.parametrize(("vectors", "queries"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_candidates(spark, vectors, queries):
    single_vector = create_small_dataframe(spark, [(0, [1.0])], SCHEMA)
    assert_rows_equal(
        nearest_neighbours(single_vector.limit(vectors), single_vector.limit(queries)),
        [],
    )
