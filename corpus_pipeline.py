"""Build packed training sequences from raw documents: quality filtering, two deduplication passes, mixing and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and returns the input for
the next stage. Results are materialized as Parquet in the cluster's shared directory to avoid recomputation. Each
intermediate result is deleted as soon as the next one is written.

All stages process texts of any length without truncation and return no rows for empty input. All but the last pass
extra columns through unchanged, regardless of their names.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, input_file_name, length, when

from furrowlake.llm.frames import (
    pack_row_struct,
    run_materialized_steps,
    unpack_row_struct,
)
from furrowlake.llm.jobs import fit_quality_model, read_table, tokenize_documents
from furrowlake.llm.mixing import schedule_documents, training_order, word_count
from furrowlake.llm.packing import pack_pieces
from furrowlake.llm.quality import drop_low_quality
from furrowlake.llm.simhash import drop_near_duplicates
from furrowlake.llm.substrings import remove_repeated_spans


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank ones. Other rows are unchanged."""
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, repeated rows and near-duplicates, keeping the row with the lowest id per group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that also occur in an earlier document, and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified texts. Rows with nothing removed, such as those with a null id or text, are
    unchanged.
    """
    packed = pack_row_struct(docs, doc_id=col("doc_id"), text=col("text")).withColumn(
        "row", col("row").dropFields("text")
    )
    deduplicated = remove_repeated_spans(packed, min_words=13).filter(
        "n_removed = 0 OR text <> ''"
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    return unpack_row_struct(
        deduplicated.withColumn("n_chars", n_chars), "text", "n_chars"
    ).to(docs.schema.toNullable())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 2 times according to the curriculum, in training order. Null counts as a source."""
    sized_docs = pack_row_struct(
        docs, doc_id=col("doc_id"), source=col("source"), size=word_count("text")
    )
    return unpack_row_struct(
        training_order(schedule_documents(sized_docs, size=col("size")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most 1024 tokens.

    Returns one row per piece of each input row, with its token ids and position in the sequence. Null text is treated
    as empty. Sequence ids follow the training order, which is preserved by the input file names.
    """
    pieces = tokenize_documents(
        docs.select("doc_id", "text", input_file_name().alias("file"))
    )
    return pack_pieces(pieces, order_by="file").select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    return run_materialized_steps(
        docs, (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    )
