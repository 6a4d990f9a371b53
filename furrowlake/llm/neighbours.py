"""Approximate nearest neighbours by inner product, using multiprobe cross-polytope LSH and exact reranking.

Each vector is indexed in one bucket per hash table, and the number of buckets grows with the corpus. A query probes
the buckets most likely to contain its neighbours and is scored against the original vectors there. The number of
probes needed depends on the data, so it is calibrated by brute-force search on a bounded sample of the queries.

Tables are searched a few at a time to limit how many copies of the corpus are held in shuffle files at once. Among
duplicate vectors, only those that can win a tie-break are indexed, which avoids self-joining large duplicate groups.
"""

import logging
import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    size,
    xxhash64,
)
from pyspark.sql.types import FloatType

from furrowlake.llm.arrays import as_bytes, as_lists, list_sizes, expand_run_lengths
from furrowlake.llm.cross_polytope import CrossPolytopeTables
from furrowlake.llm.frames import run_materialized_steps, stored, assign_tiles
from furrowlake.operators.ranks import top_per_group
from furrowlake.session import create_small_dataframe

log = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_BUCKETS_PER_BATCH = 1 << 20

# Candidates below a score threshold are not shuffled. It admits this multiple of k neighbours per sampled query.
_SCORE_THRESHOLD_MARGIN = 3


@dataclass(frozen=True)
class SearchConfig:
    """Recall and partitioning settings for the nearest neighbour search.

    Queries probe enough buckets in each of the ``tables`` to reach the target ``recall`` on a sample of
    ``sample_queries`` queries. A bucket holds ``bucket_rows`` vectors on average, and each task scores at most about
    ``tile_rows`` queries against the same number of vectors. Each shuffle covers ``tables_per_pass`` tables. The
    last two settings do not affect the result.
    """

    recall: float = 0.95
    tables: int = 16
    bucket_rows: int = 256
    sample_queries: int = 256
    tile_rows: int = 1024
    tables_per_pass: int = 4
    seed: int = 0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, nonzero vectors with a non-null id, deduplicated by id."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        vectors.filter(
            isnotnull("vec_id")
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.max("embedding").alias("vector"))
    )


def _limit_duplicate_vectors(corpus: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector; the extra row allows for excluding the query itself.
    Further duplicates would lose the tie-break and can never be in a query's top ``k``.
    """
    return top_per_group(corpus, ["vector"], [asc("id")], k + 1).drop("place")


def _packed(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Zero-pad vectors and serialize them losslessly. Spark copies binary in bulk, but arrays element by element."""

    @arrow_udf("binary")
    def pack(lists: pa.Array) -> pa.Array:
        values = pc.list_flatten(lists).to_numpy()
        matrix = np.zeros((len(lists), dimensions), values.dtype)
        matrix[np.arange(dimensions) < list_sizes(lists)[:, None]] = values
        return pa.array([row.tobytes() for row in matrix], pa.binary())

    is_float32 = vectors.schema["vector"].dataType.elementType == FloatType()
    return vectors.withColumn(
        "vector",
        pack(col("vector").cast("array<float>" if is_float32 else "array<double>")),
    )


def _unpack_vectors(packed: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Deserialize packed float32 or float64 vectors into a float64 matrix."""
    buffer = b"".join(as_bytes(packed))
    dtype = np.float32 if len(buffer) == 4 * dimensions * len(packed) else np.float64
    return np.frombuffer(buffer, dtype).reshape(-1, dimensions).astype(np.float64)


def _rerank(
    queries: pa.Table,
    candidates: pa.Table,
    dimensions: int,
    k: int,
    threshold: float = -math.inf,
) -> pa.Table:
    """Return each query's top ``k`` candidates among those scoring at least ``threshold`` times the query's norm."""
    query_ids = queries["id"].to_numpy()
    ids = candidates["id"].to_numpy()
    query_vectors = _unpack_vectors(queries["vector"], dimensions)
    # Unlike matmul, einsum sums every pair in the same order, so identical vectors tie exactly in any tile.
    scores = np.einsum(
        "qd,nd->qn", query_vectors, _unpack_vectors(candidates["vector"], dimensions)
    )
    is_not_self = query_ids[:, None] != ids
    min_scores = threshold * np.linalg.norm(query_vectors, axis=1)
    if len(ids) > k:
        min_scores = np.maximum(
            min_scores,
            np.partition(np.where(is_not_self, scores, -np.inf), -k, axis=1)[:, -k],
        )
    query_idx, vec_idx = np.nonzero(is_not_self & (scores >= min_scores[:, None]))
    order = np.lexsort((ids[vec_idx], -scores[query_idx, vec_idx], query_idx))[
        expand_run_lengths(np.bincount(query_idx))[1] < k
    ]
    query_idx = query_idx[order]
    vec_idx = vec_idx[order]
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[vec_idx],
            "score": scores[query_idx, vec_idx],
        }
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k = top_per_group(deduplicated, ["query_id"], [desc("score"), asc("vec_id")], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _with_buckets(
    vectors: DataFrame, tables: CrossPolytopeTables, num_probes: int
) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        step = max(1, _BUCKETS_PER_BATCH // (tables.tables * num_probes))
        for chunk in (
            batch[start : start + step]
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            bucket_ids = tables.probes(
                _unpack_vectors(chunk, tables.dimensions), num_probes
            )
            yield as_lists(
                bucket_ids.ravel(), np.full(len(chunk), tables.tables * num_probes)
            )

    return stored(vectors.withColumn("buckets", compute_buckets("vector")))


def _calibrate(
    index: DataFrame,
    sample: pa.Table,
    tables: CrossPolytopeTables,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return the probes per table to reach ``target_recall`` on ``sample``, and a threshold all its neighbours meet."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(
                sample, pa.table(batch), tables.dimensions, _SCORE_THRESHOLD_MARGIN * k
            ).to_batches()

    exact = _rank_candidates(
        index.drop("buckets").mapInArrow(search_brute_force, _CANDIDATE_SCHEMA),
        _SCORE_THRESHOLD_MARGIN * k,
    )
    ground_truth = (
        index.join(broadcast(exact), col("id") == col("vec_id"))
        .drop("vector")
        .toArrow()
    )
    if not len(ground_truth):
        return 1, -math.inf
    query_vectors = _unpack_vectors(sample["vector"], tables.dimensions)
    query_idx = pc.index_in(ground_truth["query_id"], sample["id"]).to_numpy()
    threshold = (
        ground_truth["score"].to_numpy()
        / np.linalg.norm(query_vectors, axis=1)[query_idx]
    ).min()
    neighbour_buckets = (
        pc.list_flatten(ground_truth["buckets"])
        .to_numpy()
        .reshape(len(ground_truth), -1)
    )
    is_top_k = ground_truth["rank"].to_numpy() <= k

    def compute_recall(probed: np.ndarray) -> float:
        hits = (
            np.isin(neighbour_buckets[is_top_k & (query_idx == i)], probed[i]).any(
                axis=1
            )
            for i in range(len(query_vectors))
        )
        return np.concatenate(list(hits)).mean()

    max_probes = 1
    while (
        compute_recall(probed := tables.probes(query_vectors, max_probes))
        < target_recall
        and max_probes < tables.buckets
    ):
        max_probes *= 2
    num_probes = bisect_left(
        range(max_probes),
        target_recall,
        lo=1,
        key=lambda n: compute_recall(probed[:, :, :n]),
    )
    recall = compute_recall(probed[:, :, :num_probes])
    log.info(
        "Probing %d of each table's %d buckets gives the sample a recall of %.3f",
        num_probes,
        tables.buckets,
        recall,
    )
    return num_probes, threshold


def _search(
    index: DataFrame,
    queries: DataFrame,
    tables: CrossPolytopeTables,
    k: int,
    threshold: float,
    config: SearchConfig,
) -> DataFrame:
    """Return each query's top ``k`` vectors from its probed buckets, merging each pass with the previous results."""
    combined = index.withColumn("asks", lit(False)).unionByName(
        queries.withColumn("asks", lit(True))
    )
    entries = combined.select(
        "id", "vector", "asks", explode("buckets").alias("bucket")
    )
    tiles = assign_tiles(
        entries,
        "bucket",
        side="asks",
        draw=xxhash64("id"),
        weight=lit(1),
        limit=config.tile_rows,
    )
    buckets_per_pass = config.tables_per_pass * tables.buckets

    def rerank(tile: pa.Table) -> pa.Table:
        return _rerank(
            tile.filter(tile["asks"]),
            tile.filter(pc.invert(tile["asks"])),
            tables.dimensions,
            k,
            threshold,
        )

    def run_pass(first_bucket: int, top_k: DataFrame) -> DataFrame:
        pass_tiles = tiles.filter(
            col("bucket").between(first_bucket, first_bucket + buckets_per_pass - 1)
        )
        candidates = pass_tiles.groupBy("bucket", "tile").applyInArrow(
            rerank, _CANDIDATE_SCHEMA
        )
        return _rank_candidates(candidates.union(top_k.select(candidates.columns)), k)

    passes = (
        partial(run_pass, start)
        for start in range(0, tables.tables * tables.buckets, buckets_per_pass)
    )
    return run_materialized_steps(
        create_small_dataframe(index.sparkSession, [], _CANDIDATE_SCHEMA), passes
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, or all vectors if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has ``query_id``, ``rank``
    (1-based, ties broken by smaller id), ``vec_id`` and the exact ``score``. A query never matches its own id. Null ids
    are dropped, as are vectors that are null, zero or contain null or non-finite values. Duplicate ids keep their
    maximum vector, and short vectors are zero-padded. The result is empty if either input is empty.

    Queries with too few neighbours are retried with more probes until they have enough or all buckets are probed.
    """
    if k < 1:
        raise ValueError("count must be at least 1")
    corpus = stored(_limit_duplicate_vectors(_filter_valid_vectors(vectors), k))
    pending = stored(_filter_valid_vectors(queries))
    corpus_size = corpus.count()
    dimensions = corpus.union(pending).agg(F.max(size("vector"))).first()[0] or 1
    bucket_bits = round(math.log2(max(corpus_size / config.bucket_rows, 2)))
    tables = CrossPolytopeTables(dimensions, config.tables, bucket_bits, config.seed)
    index = _with_buckets(_packed(corpus, dimensions), tables, 1)
    pending = _packed(pending, dimensions)
    sample = (
        pending.orderBy(xxhash64(lit(config.seed), "id"))
        .limit(config.sample_queries)
        .toArrow()
    )
    num_probes, threshold = _calibrate(index, sample, tables, k, config.recall)

    results = None
    while True:
        neighbours = _search(
            index,
            _with_buckets(pending, tables, num_probes),
            tables,
            k,
            threshold,
            config,
        )
        completed_ids = neighbours.filter(col("rank") == k).select("query_id")
        pending = stored(
            pending.join(completed_ids, col("id") == col("query_id"), "left_anti")
        )
        is_last_attempt = num_probes == tables.buckets or pending.isEmpty()
        neighbours = (
            neighbours
            if is_last_attempt
            else neighbours.join(completed_ids, "query_id", "left_semi")
        )
        results = neighbours if results is None else results.union(neighbours)
        if is_last_attempt:
            return results
        num_probes = min(4 * num_probes, tables.buckets)
        threshold = -math.inf
