"""Graph algorithms as iterative joins, with results materialized to limit recomputation."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
    zeroifnull,
)

from clickrank.functions.scoring import sum_or_zero
from clickrank.operators.hot_keys import HotKeys, lookup_join
from clickrank.operators.rows import repartition_by_keys, stack
from clickrank.storage import materialize, materialize_with_metrics, release


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``node, pagerank`` from two-column ``source, target`` edges, each row of weight 1.

    Dangling nodes (no outgoing edges) distribute their rank over all nodes, so ranks sum to 1.
    """
    weighted_edges = materialize(_build_weighted_edges(edges))
    hot_keys = HotKeys.among(weighted_edges, "source")
    # Partition and sort the edges once, so that each join only shuffles the ranks.
    partitioned_edges = (
        repartition_by_keys(hot_keys.scatter(weighted_edges), *hot_keys.join_keys)
        .sortWithinPartitions(*hot_keys.join_keys)
        .cache()
    )

    def propagate_ranks(ranks: DataFrame) -> DataFrame:
        contribution = zeroifnull(damping * col("pagerank") / col("leaving")).alias(
            "sent"
        )
        contributions = hot_keys.replicate(
            ranks.select(col("node").alias("source"), contribution)
        )
        return _sum_contributions(
            partitioned_edges.join(contributions, hot_keys.join_keys)
        )

    try:
        zero_contributions = _sum_contributions(
            partitioned_edges.withColumn("sent", lit(0.0))
        )
        stored, ranks, next_teleport_share = _materialize_iteration(
            zero_contributions, damping
        )
        for remaining in reversed(range(iterations)):
            if remaining % 2:
                ranks = _add_teleport_share(propagate_ranks(ranks), next_teleport_share)
            else:
                previous = stored
                stored, ranks, next_teleport_share = _materialize_iteration(
                    propagate_ranks(ranks), damping
                )
                release(previous)
    finally:
        partitioned_edges.unpersist()
    return ranks.drop("leaving")


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``node, component, component_size`` from two-column undirected edges, no self-loops.

    A component's id is its smallest node. Each iteration contracts every node into the minimum of
    itself and its neighbours, alternating between ordering by id and by a freshly seeded hash.
    Id order collapses a star centred on its smallest node in one step. Hash order shrinks any graph
    by a constant factor, so even a long chain takes a logarithmic number of iterations (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges, contractions = edges.toDF("a", "b"), []
    for iteration in count():
        stored, metrics = materialize_with_metrics(
            _with_merge_targets(edges, iteration), rows=F.count("*")
        )
        contractions.append(stored)
        if not metrics["rows"]:
            break
        edges = stored.filter("NOT is_merge").select("a", "b")
        for endpoint in ("a", "b"):
            edges = edges.join(
                _get_merge_targets(stored).toDF(endpoint, "root"), endpoint
            ).drop(endpoint)
            edges = edges.withColumnRenamed("root", endpoint)

    *earlier_mappings, roots = map(
        _get_merge_targets, contractions[:-1] or contractions
    )
    for mapping in reversed(earlier_mappings):
        joined = mapping.join(roots.toDF("root", "later"), "root", "left")
        roots = joined.select("node", coalesce("later", "root").alias("root"))
    roots = materialize(roots)
    release(*contractions)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(roots, components, "root").drop("root")


def _build_weighted_edges(edges: DataFrame) -> DataFrame:
    """Count edges into ``weight`` and add a null-weight self-loop for each source.

    The self-loops hold the source's weighted out-degree in ``leaving``. They also keep nodes with
    no incoming edges in the result.
    """
    grouped = edges.toDF("source", "target").groupBy("source", "target")
    weighted_edges = grouped.agg(F.count("*").alias("weight"))
    out_degrees = weighted_edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    return stack(weighted_edges, out_degrees.withColumn("target", col("source")))


def _sum_contributions(edges: DataFrame) -> DataFrame:
    """Sum each node's incoming contributions, where ``sent`` is the amount per unit of weight."""
    return edges.groupBy(col("target").alias("node")).agg(
        sum_or_zero(col("weight") * col("sent")).alias("received"),
        F.max("leaving").alias("leaving"),
    )


def _materialize_iteration(
    contributions: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame, float]:
    """Materialize an iteration; return it, its ranks and the next iteration's teleport share.

    Rank lost to damping or dangling nodes is redistributed uniformly over all nodes. One pass
    yields that share for two iterations, so only every other iteration needs to be materialized.
    """
    stored, metrics = materialize_with_metrics(
        contributions,
        nodes=F.count("*"),
        passed=sum_or_zero("received"),
        senders=F.count("leaving"),
        passed_to_senders=sum_or_zero(when(isnotnull("leaving"), col("received"))),
    )
    num_nodes = max(metrics["nodes"], 1)
    teleport_share = (1 - metrics["passed"]) / num_nodes
    next_propagated_rank = damping * (
        metrics["passed_to_senders"] + teleport_share * metrics["senders"]
    )
    return (
        stored,
        _add_teleport_share(stored, teleport_share),
        (1 - next_propagated_rank) / num_nodes,
    )


def _add_teleport_share(contributions: DataFrame, teleport_share: float) -> DataFrame:
    return contributions.select(
        "node", "leaving", (col("received") + teleport_share).alias("pagerank")
    )


def _with_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Deduplicate edges, drop self-loops and append each node's merge target as ``is_merge``."""
    ordered = (
        edges.filter("a != b")
        .select(least("a", "b"), greatest("a", "b"))
        .toDF("a", "b")
    )
    distinct_edges = ordered.distinct()
    incident_edges = distinct_edges.select(
        explode(array("a", "b")).alias("node"), "a", "b"
    )
    neighbours = incident_edges.select("node", explode(array("a", "b")).alias("near"))
    merge_target = (
        min_by("near", xxhash64(lit(iteration), "near"))
        if iteration % 2
        else F.min("near")
    )
    merges = neighbours.groupBy("node").agg(merge_target, lit(True))
    return distinct_edges.withColumn("is_merge", lit(False)).union(merges)


def _get_merge_targets(stored: DataFrame) -> DataFrame:
    return stored.filter("is_merge").select("a", "b").toDF("node", "root")
