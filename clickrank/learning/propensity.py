"""Purchase propensity: the probability that a user buys a product on the day they click it.

A logistic regression combines the day's clicks with the product's and the user's conversion rates
on other days.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    least,
    lit,
    log,
    log1p,
    pmod,
    zeroifnull,
)

from clickrank.functions.instants import (
    DAY_MS,
    MINUTE_MS,
    floor_div,
    timestamp_to_millis,
)
from clickrank.functions.scoring import sum_or_zero
from clickrank.learning.linear import LinearModel, build_training_set
from clickrank.operators.hot_keys import lookup_join, salted_join
from clickrank.operators.journeys import user_clicks
from clickrank.operators.orders import filter_purchases
from clickrank.operators.rows import filter_not_null, stack
from clickrank.storage import load_json, save_json

_USER_PRODUCT_KEYS = ["user_id", "product_id"]

# Smoothing strength: at this many examples, a key's own rate and the base rate have equal weight.
_PRIOR_EXAMPLES = 10


class PropensityMetrics(NamedTuple):
    """Ranking and calibration metrics for predicted probabilities; ``None`` where undefined."""

    examples: int
    share_bought: float | None
    mean_probability: float | None
    area_under_roc: float | None


def build_daily_examples(
    clicks: DataFrame, orders: DataFrame | None = None
) -> DataFrame:
    """Aggregate clicks into one example per user, product and UTC epoch ``day``.

    The ``bought`` label is true if ``orders`` has a matching purchase. ``orders`` can be omitted
    when the examples are only used for scoring.
    """
    events = user_clicks(clicks).withColumn("order_ts", lit(None).cast("timestamp"))
    if orders is not None:
        purchases = filter_not_null(
            filter_purchases(orders), *_USER_PRODUCT_KEYS, "order_ts"
        ).select(*_USER_PRODUCT_KEYS, "order_ts")
        events = stack(events, purchases)
    day = floor_div(coalesce("event_ts_ms", timestamp_to_millis("order_ts")), DAY_MS)
    return (
        events.groupBy(*_USER_PRODUCT_KEYS, day.alias("day"))
        .agg(
            count("event_ts_ms").alias("click_count"),
            F.min("event_ts_ms").alias("first_ms"),
            F.max("event_ts_ms").alias("last_ms"),
            (count("order_ts") > 0).alias("bought"),
        )
        .filter("click_count > 0")
    )


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression with its base rate and user and product purchase stats (``records``)."""

    records: dict[str, DataFrame]
    base_rate: float
    regression: LinearModel

    @classmethod
    def train(cls, examples: DataFrame, path: str) -> "PropensityModel":
        """Fit and save a model on :func:`build_daily_examples` output, which is read repeatedly."""
        spark = examples.sparkSession
        total, positives = examples.agg(count("*"), count_if("bought")).first()
        base_rate = (positives + 0.5) / (total + 1)
        purchase_stats = {}
        enriched_examples = examples
        for key in _USER_PRODUCT_KEYS:
            _record(examples, key).write.parquet(f"{path}/{key}")
            purchase_stats[key] = _read_purchase_stats(spark, path, key)
            other_day_stats = _leave_one_day_out_stats(
                examples, purchase_stats[key], key
            )
            enriched_examples = lookup_join(
                enriched_examples, other_day_stats, key, "day", skewed_like=examples
            )

        features = _build_feature_columns(base_rate)
        if 0 < positives < total:
            training_set = build_training_set(
                enriched_examples, features, col("bought")
            )
            estimator = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4)
            regression = LinearModel.of(estimator.fit(training_set))
        else:
            regression = LinearModel([1.0] + [0.0] * (len(features) - 1), 0.0)
        save_json(
            spark, f"{path}/model", {"base_rate": base_rate, "regression": regression}
        )
        return cls(purchase_stats, base_rate, regression)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PropensityModel":
        params = load_json(spark, f"{path}/model")
        purchase_stats = {
            key: _read_purchase_stats(spark, path, key) for key in _USER_PRODUCT_KEYS
        }
        return cls(
            purchase_stats, params["base_rate"], LinearModel(*params["regression"])
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``probability`` to examples from after the training period, ignoring ``bought``."""
        enriched_examples = examples
        for key, stats in self.records.items():
            enriched_examples = salted_join(
                enriched_examples, stats, key, how="left", skewed_like=examples
            )
        log_odds = self.regression.apply(_build_feature_columns(self.base_rate))
        return enriched_examples.select(
            *examples.columns, (1 / (1 + exp(-log_odds))).alias("probability")
        )


def evaluate_propensity(predictions: DataFrame, bins: int = 1_000) -> PropensityMetrics:
    """Evaluate scored examples, approximating ROC AUC with ``bins`` probability bins."""
    histogram = (
        predictions.groupBy(floor(col("probability") * bins).alias("step"))
        .agg(count_if("bought"), count_if(~col("bought")), sum_or_zero("probability"))
        .collect()
    )
    positives = negatives = probability_sum = concordant_pairs = 0
    for _, bin_positives, bin_negatives, bin_probability_sum in sorted(histogram):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        probability_sum += bin_probability_sum
    total = positives + negatives
    if not total:
        return PropensityMetrics(0, None, None, None)
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return PropensityMetrics(total, positives / total, probability_sum / total, auc)


def _record(examples: DataFrame, key: str, *extra_keys: str) -> DataFrame:
    return examples.groupBy(key, *extra_keys).agg(
        count("*").alias(f"{key}_examples"), count_if("bought").alias(f"{key}_bought")
    )


def _read_purchase_stats(spark: SparkSession, path: str, key: str) -> DataFrame:
    schema = f"{key} bigint, {key}_examples bigint, {key}_bought bigint"
    return spark.read.schema(schema).parquet(f"{path}/{key}")


def _leave_one_day_out_stats(
    examples: DataFrame, total_stats: DataFrame, key: str
) -> DataFrame:
    """Subtract each day's counts from the key's totals to prevent target leakage."""
    daily_stats = _record(examples, key, "day")
    other_day_counts = [
        (total_stats[name] - daily_stats[name]).alias(name)
        for name in total_stats.columns
        if name != key
    ]
    return daily_stats.join(total_stats, key).select(key, "day", *other_day_counts)


def _build_feature_columns(base_rate: float) -> list[Column]:
    def compute_log_odds(key: str) -> Column:
        smoothed_positives = zeroifnull(f"{key}_bought") + _PRIOR_EXAMPLES * base_rate
        return log(
            smoothed_positives
            / (zeroifnull(f"{key}_examples") + _PRIOR_EXAMPLES - smoothed_positives)
        )

    minutes_to_midnight = (DAY_MS - pmod("first_ms", lit(DAY_MS))) / MINUTE_MS
    return [
        compute_log_odds("product_id"),
        compute_log_odds("user_id"),
        log("click_count"),
        log1p((col("last_ms") - col("first_ms")) / MINUTE_MS),
        log1p(least(minutes_to_midnight, lit(120))),
    ]
