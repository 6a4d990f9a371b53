"""Near-duplicate detection using SimHash fingerprints and a search with no false negatives.

The search uses covering locality-sensitive hashing (Pagh, "Locality-sensitive Hashing without False Negatives", 2016).
Fingerprints are deduplicated before the search, skewed buckets are compared in tiles of bounded size, and each
task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from furrowlake.llm.arrays import (
    as_bytes,
    as_lists,
    bounds,
    list_sizes,
    map_texts,
    expand_run_lengths,
    split_words,
)
from furrowlake.llm.frames import pack_row_struct, stored, unpack_row_struct
from furrowlake.operators.graph import connected_components
from furrowlake.operators.joins import lookup_join
from furrowlake.operators.sieve import KeySieve

# Matches the seed of Spark's xxhash64, so fingerprints can be reproduced in SQL.
HASH_SEED = 42

# The number of hash tables doubles with each additional bit of Hamming distance.
MAX_DISTANCE = 8


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_counts = split_words(pc.ascii_lower(texts))
    (joined_words,) = as_bytes(
        pc.binary_join(as_lists(words, np.array([len(words)])), " ")
    )
    word_starts = bounds(pc.binary_length(words).to_numpy() + 1)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    text_idx, shingle_idx = expand_run_lengths(shingle_counts)
    first_word = bounds(word_counts)[text_idx] + shingle_idx
    spans = map(
        slice,
        word_starts[first_word].tolist(),
        (word_starts[first_word + widths[text_idx]] - 1).tolist(),
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(joined_words.__getitem__, spans),
            repeat(HASH_SEED),
        ),
        "<u8",
    )

    # A histogram of byte values gives the counts for eight bits in one pass.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")
    )


def simhash(text: str | Column, shingle_words: int = 4) -> Column:
    """Return the signed 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and a shingle's words are joined by a single space. Repeated shingles count each time.
    Text with fewer than ``shingle_words`` words forms a single shingle, and null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def build_covering_masks(max_distance: int) -> np.ndarray:
    """Build masks with about 32 bits set, such that any ``max_distance`` bits are all excluded by at least one mask.

    Each bit position and each mask is assigned a nonzero binary vector of length ``max_distance + 1``. A mask includes
    the bits whose vectors have an odd inner product with its own. Since ``max_distance`` vectors cannot span the space,
    some vector is orthogonal to all of them, and its mask excludes those bits.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    vectors = np.arange(1, 2 ** (max_distance + 1))
    bit_vectors = np.resize(np.random.default_rng(0).permutation(vectors), 64)
    return np.packbits(np.bitwise_count(vectors[:, None] & bit_vectors) % 2).view(
        np.int64
    )


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parent[nodes] != nodes).any():
        parent[nodes] = parent[parent[nodes]]
        nodes = parent[nodes]
    return nodes


def _union_pairs(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of many pairs at once, retrying pairs whose update to a root was overwritten."""
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        parent[np.maximum(left, right)] = np.minimum(left, right)


def _compute_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each tile and link each fingerprint to the minimum of its component within the batch."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        tile_sizes = list_sizes(batch["members"])
        fingerprints, node_ids = np.unique(members, return_inverse=True)
        parent = np.arange(len(fingerprints))
        tile_end = np.repeat(np.cumsum(tile_sizes), tile_sizes)
        unsigned = members.view(np.uint64)
        left = np.arange(len(members))
        for offset in range(1, tile_sizes.max(initial=0)):
            left = left[left + offset < tile_end[left]]
            matches = left[
                np.bitwise_count(unsigned[left] ^ unsigned[left + offset])
                <= max_distance
            ]
            _union_pairs(parent, node_ids[matches], node_ids[matches + offset])
        roots = fingerprints[_find_roots(parent, np.arange(len(fingerprints)))]
        yield pa.record_batch({"fingerprint": fingerprints, "least": roots}).filter(
            fingerprints != roots
        )


def _build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within ``max_distance``."""
    masks = build_covering_masks(max_distance).tolist()
    buckets = [
        xxhash64(lit(table), col("fingerprint").bitwiseAND(mask))
        for table, mask in enumerate(masks)
    ]
    entries = fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    candidate_buckets = entries.groupBy("bucket").count().filter("count > 1")

    # Hash-partition skewed buckets into blocks. Each pair of blocks in a bucket forms a tile.
    num_blocks = ceil(col("count") / (tile_rows / 2))
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    # Force a sort-merge join: Spark's size estimates ignore the explode fan-out, so it might broadcast all entries.
    tiles = (
        lookup_join(entries, candidate_buckets.hint("merge"), ["bucket"], "inner")
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .filter((block_id != col("other")) | (num_blocks == 1))
        .groupBy("bucket", least(block_id, "other"), greatest(block_id, "other"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    compute_edges = partial(_compute_spanning_edges, max_distance=max_distance)
    return tiles.select("members").mapInArrow(
        compute_edges, "fingerprint long, least long"
    )


def assign_cluster_leaders(
    fingerprints: DataFrame, rank: Column, max_distance: int = 4, tile_rows: int = 4096
) -> DataFrame:
    """Add the ``leader`` (minimum ``rank``) and ``members`` (row count) of each row's cluster. Clusters are connected
    components of ``fingerprint`` values within Hamming distance ``max_distance``. ``fingerprints`` is read twice.
    """
    fingerprint_stats = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min(rank).alias("leader"), count("*").alias("members")
        )
    )
    components = connected_components(
        _build_similarity_edges(fingerprint_stats, max_distance, tile_rows)
    ).toDF("fingerprint", "component")

    def add_component(df: DataFrame) -> DataFrame:
        return lookup_join(df, components, ["fingerprint"]).withColumn(
            "component", coalesce("component", "fingerprint")
        )

    clusters = (
        add_component(fingerprint_stats)
        .groupBy("component")
        .agg(F.min("leader"), F.sum("members"))
    )
    return lookup_join(
        add_component(fingerprints),
        clusters.toDF("component", "leader", "members"),
        ["component"],
    ).drop("component")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id in the document's connected component. Null and blank texts have fingerprint 0,
    which matches like any other. Duplicate rows are kept. Rows with null ids still link documents, but ``component_id``
    is null only if every id in the component is null. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = stored(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    clustered = assign_cluster_leaders(fingerprints, col("doc_id"), max_distance)
    return clustered.select(
        "doc_id", "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups`` to the single row with the smallest id, keeping all columns.

    Null ids sort last, and ties are broken by a hash of the text. Rows without duplicates are not shuffled.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )
    fingerprints = stored(
        docs.select(
            row_key.alias("identity"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    duplicates = stored(
        assign_cluster_leaders(fingerprints, col("identity"), max_distance).filter(
            "members > 1"
        )
    )
    rows = pack_row_struct(docs, identity=row_key)
    key_filter = KeySieve(duplicates, ["identity"])
    deduplicated = (
        key_filter.caught(rows)
        .join(
            duplicates.filter("identity <> leader").select("identity").distinct(),
            "identity",
            "left_anti",
        )
        .withColumn(
            "copy",
            row_number().over(Window.partitionBy("identity").orderBy("identity")),
        )
        .filter("copy = 1")
    )
    return unpack_row_struct(key_filter.missed(rows)).union(
        unpack_row_struct(deduplicated)
    )
