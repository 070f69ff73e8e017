"""Near-duplicate clustering with BagMinHash signatures, LSH banding and exact multiset overlap.

Exact duplicates are merged first. Buckets with the same pivot (their lowest document id) then form
one candidate group, so a text is shuffled once per pivot rather than once per band. Groups are
partitioned into tiles of bounded size. Each task compares a tile's texts exactly and emits one link
per text instead of every matching pair.

A text still outside its group's largest cluster is an outlier (``is_stray``) and must also be
compared against the other tiles. A very large group of near-duplicates has few outliers. A group
that only shares a passage is all outliers, but texts with too much unique content are pruned using
shingle counts.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from clickrank.llm.bag_minhash import build_shingle_bags, compute_signatures
from clickrank.llm.batches import sizes_to_offsets, make_slice_udf
from clickrank.llm.frames import digest_of, unused_column_name, text_or_empty
from clickrank.llm.hashing import GOLDEN_GAMMA, mix64
from clickrank.llm.tiles import link_tiles
from clickrank.operators.graph import connected_components
from clickrank.operators.hot_keys import lookup_join
from clickrank.operators.rows import repartition_by_keys
from clickrank.storage import (
    materialize,
    materialize_with_metrics,
    materialized,
    release,
)

# Fixed cost per text on top of its shingle count, which bounds the number of texts in a tile.
_PER_TEXT_OVERHEAD = 400


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the default bands, a pair at the threshold shares no bucket with probability 3e-6.
    ``tile_load``, measured in shingles, bounds task memory without affecting which pairs are found.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    tile_load: int = 300_000


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Map each ``doc_id`` to a ``class_id``, the lowest id in its connected component.

    Two texts are linked if the case-insensitive weighted Jaccard similarity of their word shingles
    meets the threshold. A text shorter than one shingle links only to texts with the same words;
    null, empty and blank texts form one cluster. Rows sharing an id count as one document,
    represented by the text with the lowest digest. Rows with a null id are not compared and get a
    null ``class_id``.
    """
    lsh_udf = make_slice_udf(
        partial(_compute_lsh_buckets, similarity),
        "struct<size:bigint,buckets:array<bigint>>",
    )
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    texts = docs_with_id.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    texts = texts.withColumn("digest", digest_of(col("text")))

    signatures = materialize(
        texts.select("doc_id", "digest", lsh_udf("text").alias("signed"))
    )
    signatures_by_id = signatures.groupBy("doc_id").agg(
        F.min("digest").alias("digest"), min_by("signed", "digest").alias("signed")
    )
    unique_docs = materialize(
        signatures_by_id.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            any_value("signed").alias("signed"),
        )
    )
    members = _find_candidate_groups(unique_docs)
    candidate_keys = members.select("doc_id", "digest").distinct()
    candidate_texts = lookup_join(
        texts, candidate_keys, "doc_id", "digest", how="semi", skewed_like=signatures
    )
    with materialized(
        candidate_texts.drop("digest").dropDuplicates(["doc_id"])
    ) as member_texts:
        clusters = _cluster_candidates(members.drop("digest"), member_texts, similarity)
    duplicate_clusters = (
        unique_docs.join(clusters, "doc_id", "left")
        .filter("class_id IS NOT NULL OR copies > 1")
        .select("digest", coalesce("class_id", "doc_id").alias("class_id"))
    )
    assignments = lookup_join(
        signatures_by_id.drop("signed"),
        duplicate_clusters,
        "digest",
        how="left",
        skewed_like=signatures,
    )
    result = materialize(
        assignments.select("doc_id", coalesce("class_id", "doc_id").alias("class_id"))
    )
    release(signatures, unique_docs, members)
    return result.union(docs.filter(col("doc_id").isNull()).select("doc_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the lowest id in each cluster from :func:`cluster_near_duplicates`.

    Rows with a null id are deduplicated by exact text.
    """
    clusters = cluster_near_duplicates(docs, similarity)
    duplicate_ids = materialize(clusters.filter("doc_id != class_id").select("doc_id"))
    digest = digest_of(text_or_empty())
    row_number_col = unused_column_name(docs, "number")
    doc_window = Window.partitionBy("doc_id", when(col("doc_id").isNull(), digest))
    representatives = lookup_join(docs, duplicate_ids, "doc_id", how="anti")
    ranked = representatives.withColumn(
        row_number_col, row_number().over(doc_window.orderBy(digest))
    )
    return ranked.filter(col(row_number_col) == 1).select(docs["*"])


def _compute_lsh_buckets(
    similarity: SimilarityConfig, texts: pa.Array
) -> pa.StructArray:
    """Return each text's shingle count and its LSH bucket in each band."""
    bags = build_shingle_bags(texts, similarity.shingle_words)
    n_slots = similarity.bands * similarity.band_slots
    slot_hashes = mix64(
        compute_signatures(bags, n_slots)
        + GOLDEN_GAMMA * np.arange(n_slots, dtype=np.uint64)
    )
    buckets = slot_hashes.reshape(-1, similarity.band_slots).sum(axis=1).view(np.int64)
    buckets_by_text = pa.FixedSizeListArray.from_arrays(buckets, similarity.bands)
    return pa.StructArray.from_arrays(
        [bags.sizes(), buckets_by_text], ["size", "buckets"]
    )


def _find_candidate_groups(unique_docs: DataFrame) -> DataFrame:
    """Return ``pivot, doc_id, digest, size`` for members of buckets with multiple documents."""
    bucket = explode("signed.buckets").alias("bucket")
    bucket_entries = unique_docs.select("doc_id", "digest", "signed.size", bucket)
    pivots = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    return materialize(
        lookup_join(bucket_entries, pivots, "bucket").drop("bucket").distinct()
    )


def _cluster_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id, class_id`` for the candidates that have at least one link."""
    parts = least(_parts(lit(True), similarity), count("*") - 1).alias("parts")
    split_groups, metrics = materialize_with_metrics(
        members.groupBy("pivot").agg(parts).filter("parts > 1"), pivots=count("*")
    )
    members = lookup_join(members, split_groups, "pivot", how="left").fillna(
        {"parts": 1}
    )
    is_pivot = col("doc_id") == col("pivot")
    partition_ids = when(is_pivot, _all_partition_ids("parts")).otherwise(
        array(_hash_partition_id("parts"))
    )
    tiled = members.select("doc_id", "pivot", explode(partition_ids).alias("part"))
    clusters = _links_to_clusters(_links(tiled, texts, similarity))
    if not metrics["pivots"]:
        return clusters
    cross_tile_candidates = _find_cross_tile_candidates(
        members.filter("parts > 1").drop("parts"), clusters, texts, similarity
    )
    return _links_to_clusters(
        _links(
            _assign_grid_tiles(cross_tile_candidates, similarity), texts, similarity
        ).union(clusters)
    )


def _find_cross_tile_candidates(
    members: DataFrame,
    clusters: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the members that could link across tiles, flagging outliers with ``is_stray``."""
    joined = members.join(clusters, "doc_id", "left")
    clustered = materialize(
        joined.withColumn("class_id", coalesce("class_id", "doc_id"))
    )
    cluster_loads = clustered.groupBy("pivot", "class_id").agg(
        F.sum(_text_cost()).alias("load")
    )
    group_stats, metrics = materialize_with_metrics(
        cluster_loads.groupBy("pivot").agg(
            max_by("class_id", "load").alias("largest"),
            (F.sum("load") - F.max("load") > similarity.tile_load).alias("is_crowd"),
        ),
        any_crowd=bool_or("is_crowd"),
    )
    flagged = lookup_join(clustered, group_stats, "pivot")
    flagged = flagged.withColumn("is_stray", col("class_id") != col("largest"))
    if not metrics["any_crowd"]:
        return flagged
    viable_candidates = _prune_candidates(flagged.filter("is_crowd"), texts, similarity)
    return flagged.filter("NOT is_crowd").unionByName(viable_candidates)


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot be part of a link between an outlier and another cluster.

    A text's overlap with another cluster is at most the number of its shingles that occur outside
    its own cluster. This gives an upper bound, ``reach``, on the size of any text it can match.
    Each text in a pair must be within the other's bound.
    """
    shingles_udf = make_slice_udf(
        partial(_shingle_elements, similarity), "array<bigint>"
    )
    shingles = texts.join(
        members.select("doc_id", "class_id").distinct(), "doc_id"
    ).select("doc_id", "class_id", explode(shingles_udf("text")).alias("element"))
    spans_clusters = (F.min("class_id") != F.max("class_id")).alias("crosses")
    shared_shingles = (
        shingles.groupBy("element")
        .agg(spans_clusters)
        .filter("crosses")
        .select("element")
    )
    shared_counts = (
        lookup_join(shingles, shared_shingles, "element", how="semi")
        .groupBy("doc_id")
        .count()
    )
    max_match_size = ceil(col("count") * (1 + 1 / similarity.threshold)) - col("size")
    with_bounds = materialize(
        members.join(shared_counts, "doc_id").withColumn("reach", max_match_size)
    )

    def aggregate_bounds(condition: Column) -> Column:
        min_size = F.min(when(condition, col("size")))
        max_bound = F.max(when(condition, max_match_size))
        return struct(min_size.alias("size"), max_bound.alias("reach"))

    is_outlier = col("is_stray")
    group_bounds = with_bounds.groupBy("pivot").agg(
        aggregate_bounds(lit(True)).alias("of_all"),
        aggregate_bounds(is_outlier).alias("of_strays"),
    )
    match_bounds = when(is_outlier, col("of_all")).otherwise(col("of_strays"))
    is_within_bounds = (match_bounds["size"] <= col("reach")) & (
        col("size") <= match_bounds["reach"]
    )
    return (
        lookup_join(with_bounds, group_bounds, "pivot")
        .filter(is_within_bounds)
        .select(*members.columns)
    )


def _shingle_elements(similarity: SimilarityConfig, texts: pa.Array) -> pa.ListArray:
    bags = build_shingle_bags(texts, similarity.shingle_words)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(bags.sizes()), bags.elements().view(np.int64)
    )


def _assign_grid_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign grid tiles so that each outlier shares a tile with every member of its group.

    Each outlier is replicated across one grid row, and every member across one grid column.
    """
    grid_shapes = members.groupBy("pivot").agg(
        _parts(col("is_stray"), similarity).alias("rows"),
        _parts(lit(True), similarity).alias("columns"),
    )
    grid_members = lookup_join(members, grid_shapes.filter("rows > 0"), "pivot")
    outliers = grid_members.filter("is_stray")
    row_tiles = outliers.select(
        "doc_id",
        "pivot",
        _hash_partition_id("rows"),
        explode(_all_partition_ids("columns")),
    )
    column_tiles = grid_members.select(
        "doc_id",
        "pivot",
        explode(_all_partition_ids("rows")),
        _hash_partition_id("columns"),
    )
    return (
        row_tiles.union(column_tiles)
        .toDF("doc_id", "pivot", "row", "column")
        .distinct()
    )


def _links(
    tiled: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Repartition by tile and link similar texts. All columns but ``doc_id`` form the tile key."""
    tile_key = xxhash64(*tiled.drop("doc_id").columns).alias("tile")
    tile_texts = tiled.select(tile_key, "doc_id").join(texts, "doc_id")
    sorted_texts = repartition_by_keys(tile_texts, "tile").sortWithinPartitions(
        "tile", "doc_id"
    )
    link_fn = partial(link_tiles, similarity.shingle_words, similarity.threshold)
    return materialize(
        sorted_texts.mapInArrow(link_fn, "doc_id bigint, class_id bigint")
    )


def _links_to_clusters(links: DataFrame) -> DataFrame:
    return (
        connected_components(links)
        .select("node", "component")
        .toDF("doc_id", "class_id")
    )


def _text_cost() -> Column:
    return col("size") + _PER_TEXT_OVERHEAD


def _parts(condition: Column, similarity: SimilarityConfig) -> Column:
    """Return an aggregate for the number of partitions needed by the texts matching ``condition``.

    The result is capped at the number of matching texts.
    """
    n_partitions = ceil(F.sum(when(condition, _text_cost())) / similarity.tile_load)
    return least(n_partitions, count_if(condition))


def _hash_partition_id(parts: str) -> Column:
    return pmod(xxhash64("doc_id"), col(parts))


def _all_partition_ids(parts: str) -> Column:
    return sequence(lit(0), col(parts) - 1)
