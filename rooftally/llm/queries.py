"""Predefined queries that run the corpus operators on a directory, with digests replacing content.

The directory contains `documents.parquet` (doc_id, text) and `pages.parquet` (page_id, url, html).
"""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm import bpe
from rooftally.llm.jaccard_join import near_duplicate_components
from rooftally.llm.line_dedup import dedup_lines
from rooftally.llm.packing import pack_documents
from rooftally.llm.quality_classifier import classify_quality
from rooftally.llm.quality_rules import RULES, apply_rules
from rooftally.llm.rows import text_or_empty
from rooftally.llm.sharding import HashRing, assign_shards
from rooftally.llm.substring_dedup import remove_repeated_passages
from rooftally.llm.warc import read_archives, write_archives
from rooftally.sources.scratch import create_scratch_folder


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(join(data_dir, "documents.parquet"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near duplicates of earlier lines removed."""
    result = dedup_lines(read_documents(spark, data_dir))
    return result.select("doc_id", "n_lines", "n_removed_lines", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the first document in its near-duplicate cluster."""
    result = near_duplicate_components(read_documents(spark, data_dir))
    return result.select("doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and `kept` flag from a classifier trained on the same corpus."""
    result = classify_quality(read_documents(spark, data_dir))
    return result.select(
        "doc_id", F.round("quality_score", 6).alias("quality_score"), "kept"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of at most 2048 tokens."""
    pieces = pack_documents(read_documents(spark, data_dir))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and a digest of the rest."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "CAST(size(removed_spans) AS long) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.encode(read_documents(spark, data_dir).select("doc_id", "text"))
    return bpe.decode(encoded.drop("text")).selectExpr(
        "doc_id",
        f"length(ids) DIV {bpe.ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and `kept`."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = apply_rules(read_documents(spark, data_dir), report=count_cols)
    base_failed = RULES["too_few_words"](evaluated) | RULES["repeated_phrases"](
        evaluated
    )
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata."""
    archive_dir = join(create_scratch_folder(spark), "archives")
    write_archives(spark.read.parquet(join(data_dir, "pages.parquet")), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards whose row counts differ by at most one.

    With bounded loads a row's shard depends on other rows, so `grown_shard` can't be guaranteed
    and is left null.
    """
    doc_sizes = read_documents(spark, data_dir).select(
        "doc_id",
        "text",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = assign_shards(doc_sizes, HashRing(shards=24))
    return sharded.drop("text").withColumn("grown_shard", F.lit(None).cast("int"))
