"""Jobs that run each operator with its production settings on the Parquet tables in a data directory.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding). The jobs return reports that contain digests in place of text or tokens.
"""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    octet_length,
    size,
)

from furrowlake.functions.columns import with_column_evaluated_once
from furrowlake.llm.arrays import as_bytes, map_texts
from furrowlake.llm.chain_crf import ChainCrf
from furrowlake.llm.frames import stored
from furrowlake.llm.licenses import scan_licenses
from furrowlake.llm.mixing import schedule_documents, word_count
from furrowlake.llm.neighbours import nearest_neighbours
from furrowlake.llm.packing import tokenize_and_split, pack_pieces
from furrowlake.llm.quality import score_quality, train_quality_model
from furrowlake.llm.sharding import assign_shards, shard_for_key
from furrowlake.llm.simhash import near_duplicate_groups
from furrowlake.llm.substrings import remove_repeated_spans
from furrowlake.storage.folders import escape_glob

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
HELD_OUT_FOLDS = 5
QUERY_STRIDE = 20
SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def to_hex64(number: str | Column) -> Column:
    """Format a 64-bit integer as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(number)), 16, "0")


def is_held_out() -> Column:
    """Return whether a document is in the held-out fold, which is excluded from training and used for evaluation."""
    return crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0


def fit_quality_model(docs: DataFrame, data_dir: str) -> ChainCrf:
    """Train a quality model on ``docs`` and the labels in ``data_dir``, excluding the held-out fold."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``tokenize_and_split`` with the production tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tokenize_and_split(
        docs, os.path.join(resolved_dir, TOKENIZER_FILE), end_id=END_OF_DOCUMENT
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a line-level quality model on the labelled documents and score every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, fit_quality_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        size("line_scores").alias("n_lines"),
        size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences and report the placement of each chunk."""
    chunks = tokenize_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_dir
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose ID is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def _compute_word_digests(texts: pa.Array) -> pa.Array:
    """Return each text's word count and the SHA-256 digest of its words joined by spaces."""
    word_lists = map(bytes.split, as_bytes(texts))
    digests = [
        (len(words), hashlib.sha256(b" ".join(words)).hexdigest())
        for words in word_lists
    ]
    return pa.array(digests, pa.struct({"words": pa.int64(), "sha256": pa.string()}))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words seen in an earlier document. Report word counts and a digest of what remains."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = map_texts(
        make_valid_utf8("text"),
        _compute_word_digests,
        "struct<words: long, sha256: string>",
    )
    return with_column_evaluated_once(deduplicated, "kept", digest).select(
        "doc_id",
        (col("kept.words") + col("n_removed")).alias("n_words"),
        "n_removed",
        col("kept.sha256").alias("kept_sha256"),
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licenses, match positions and most restrictive usage category."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "usage", "matches")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within a Hamming distance of four."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex64("fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a source mixture 1.5 times the corpus size and list the documents by first scheduled position."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    scheduled = schedule_documents(stored(doc_sizes), size=col("size"))
    columns = [
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "positions",
    ]
    return scheduled.orderBy(get("positions", 0).asc_nulls_last(), "doc_id").select(
        columns
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards by ID, and report its assignment after resharding to nine."""
    text = coalesce("text", lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(records, "doc_id", SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", SHARDS + 1)
    )


KEPT_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS opened
    FROM words
), judged AS (
    SELECT *, place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY opened) < doc_id AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
