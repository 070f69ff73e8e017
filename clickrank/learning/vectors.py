"""Product embeddings from click sequences, by random projection of the transition graph.

Each product is initialized with a pseudo-random unit vector and repeatedly averaged with its graph
neighbours, so products on the same browsing paths get similar embeddings (based on Chen et al.,
"Fast and accurate network embeddings via very sparse random projection", 2019). Each iteration is
a join and an aggregation; unlike word2vec, no single machine holds the full embedding table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    inline,
    lit,
    log,
    sequence,
    signum,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickrank.operators.hot_keys import lookup_join
from clickrank.operators.journeys import steps, user_clicks
from clickrank.storage import materialize, materialize_with_metrics, release


def compute_product_embeddings(
    clicks: DataFrame, dimensions: int = 32, hops: int = 5, seed: int = 1
) -> DataFrame:
    """Return ``product_id, training_clicks`` and a unit-norm ``embedding`` per clicked product."""
    products = materialize(
        user_clicks(clicks)
        .distinct()
        .groupBy("product_id")
        .agg(count("*").alias("clicks"))
    )
    edges = _links(_build_weighted_transitions(clicks), products)
    initial_embedding = transform(
        sequence(lit(1), lit(dimensions)),
        lambda dim: signum(xxhash64(lit(seed), "product_id", dim) + 0.5)
        / dimensions**0.5,
    )
    embeddings = materialize(
        products.select("product_id", initial_embedding.alias("embedding"))
    )
    global_mean = [0.0] * dimensions
    for _ in range(hops):
        # Averaging moves all embeddings towards the global mean. Subtract only half of it, since
        # full centring would point a best seller away from every product that it follows.
        global_mean_col = lit(global_mean).cast("array<double>")
        neighbour_mean = _weighted_mean("weight", dimensions)
        centred_embedding = zip_with(
            neighbour_mean, global_mean_col, lambda x, mean: x - mean / 2
        )
        propagated_embeddings = (
            lookup_join(edges, embeddings, "product_id")
            .groupBy(col("neighbour_id").alias("product_id"))
            .agg(centred_embedding.alias("embedding"), F.sum("weight").alias("mass"))
        )
        previous_embeddings = embeddings
        embeddings, metrics = materialize_with_metrics(
            _l2_normalize(propagated_embeddings, initial_embedding),
            mean=_weighted_mean("mass", dimensions),
        )
        global_mean = metrics["mean"]
        release(previous_embeddings)
    release(edges)
    training_counts = products.withColumnRenamed("clicks", "training_clicks")
    return training_counts.join(embeddings.drop("mass"), "product_id")


def _build_weighted_transitions(clicks: DataFrame) -> DataFrame:
    """Weight transitions by 1 / sqrt(user's click count) so that crawlers do not dominate."""
    valid_clicks = user_clicks(clicks)
    user_weight = (1 / sqrt(count("*"))).alias("say")
    return lookup_join(
        steps(clicks),
        valid_clicks.groupBy("user_id").agg(user_weight),
        "user_id",
        skewed_like=valid_clicks,
    )


def _links(transitions: DataFrame, products: DataFrame) -> DataFrame:
    """Build bidirectional edges weighted by positive pointwise mutual information (PPMI).

    A best seller follows any product at roughly the chance rate, so its edges have little weight.
    A low-weight self-loop on each product keeps isolated products in the graph.
    """
    endpoints = ["from_product_id", "to_product_id"]
    both_directions = [
        struct(col(src).alias("a"), col(dst).alias("b"))
        for src, dst in (endpoints, endpoints[::-1])
    ]
    edge_counts, totals = materialize_with_metrics(
        transitions.select(inline(array(*both_directions)), "say")
        .groupBy(col("a").alias("product_id"), col("b").alias("neighbour_id"))
        .agg(F.sum("say").alias("steps")),
        steps=F.sum("steps"),
    )
    degrees = edge_counts.groupBy("product_id").agg(F.sum("steps"))
    edges = edge_counts
    for endpoint in ("product", "neighbour"):
        endpoint_degrees = degrees.toDF(f"{endpoint}_id", f"{endpoint}_steps")
        edges = lookup_join(
            edges, endpoint_degrees, f"{endpoint}_id", skewed_like=edge_counts
        )
    expected_count = (
        col("product_steps") * col("neighbour_steps") / lit(totals["steps"])
    )
    weight = (sqrt("steps") * log(col("steps") / expected_count)).alias("weight")
    self_loops = products.select("product_id", "product_id", lit(1e-3))
    weighted_edges = edges.select("product_id", "neighbour_id", weight).filter(
        "weight > 0"
    )
    return materialize(weighted_edges.union(self_loops))


def _weighted_mean(weight_col: str, dimensions: int) -> Column:
    mean_exprs = (
        f"sum({weight_col} * embedding[{dim}]) / sum({weight_col})"
        for dim in range(dimensions)
    )
    return expr(f"array({', '.join(mean_exprs)})")


def _l2_normalize(embeddings: DataFrame, fallback: Column) -> DataFrame:
    norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x))
    normalized = transform("embedding", lambda x: x / col("length"))
    unit_vector = when(col("length") > 1e-9, normalized).otherwise(fallback)
    return (
        embeddings.withColumn("length", norm)
        .withColumn("embedding", unit_vector)
        .drop("length")
    )
