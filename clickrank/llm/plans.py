"""Predefined text processing pipelines over a directory of ``<name>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from clickrank.llm.articles import extract_articles
from clickrank.llm.chat import format_conversations, compute_formatted_digests
from clickrank.llm.decontamination import flag_contaminated
from clickrank.llm.licences import scan_licences
from clickrank.llm.line_templates import drop_template_lines
from clickrank.llm.mixing import assign_round_robin_weights, compute_mix_allocations
from clickrank.llm.near_duplicates import cluster_near_duplicates
from clickrank.llm.personal_data import find_personal_data
from clickrank.llm.quality import judge_quality
from clickrank.llm.repeats import remove_duplicate_substrings
from clickrank.storage import Folder

_CORE_PII_TYPES = ("email", "ip", "card", "phone")

# Spark's minimum file split size.
_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning a single small file to use all cores."""
    location = Folder(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.parquet(location.path)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = location.is_file() and location.size() < parallelism * _SPLIT_BYTES
    return df.repartition(parallelism) if is_small else df


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, pass/fail flags and failed rules."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and count each document's lines whose template recurs across the corpus."""
    cleaned = drop_template_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_dropped_lines")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text, with its length in code points."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint")
    return articles.select("page_id", "url", "text", n_chars.alias("n_chars"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id",
        "contaminated",
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        array_max("leaks.similarity").alias("similarity"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single text with turn markers and loss mask spans."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and compute digests from the output to verify content is preserved.

    A digest needs its whole conversation in one task, so sections would only add a second shuffle.
    """
    return compute_formatted_digests(format_conversations(turns, section_turns=None))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation for a data mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    allocations = compute_mix_allocations(docs, assign_round_robin_weights(docs))
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the document to keep in each cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining bytes."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _CORE_PII_TYPES
        ),
        sha2(serialize_spans(filter_spans(*_CORE_PII_TYPES)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive terms."""
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_join("licences", ",").alias("licences"),
        "terms",
        "is_licence_text",
    )
