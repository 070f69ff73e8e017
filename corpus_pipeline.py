"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns. See the operator docstrings for how
nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from clickrank.llm.decontamination import drop_contaminated
from clickrank.llm.frames import WORD_PATTERN, unused_column_name
from clickrank.llm.line_templates import drop_template_lines
from clickrank.llm.mixing import assign_round_robin_weights, mix_documents
from clickrank.llm.near_duplicates import drop_near_duplicates
from clickrank.llm.plans import read_table
from clickrank.llm.quality import filter_by_quality
from clickrank.storage import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty documents."""
    return filter_by_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines, update ``n_chars`` and drop documents with no words left.

    The first document with each template keeps it; otherwise, a cluster of near-duplicates would
    be removed entirely at this stage.
    """
    count_column = unused_column_name(docs, "n_dropped_lines")
    cleaned = drop_template_lines(docs, count_as=count_column, keep_first=True).drop(
        count_column
    )
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", length("text").cast("bigint"))
    return cleaned.filter(col("text").rlike(WORD_PATTERN))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a training mix of the same size as the input.

    Return one row per document occurrence, with its ``epoch`` and ``position``.
    """
    return mix_documents(docs, assign_round_robin_weights(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
