"""One-hour-ahead click forecasts per product.

The expected count is a product's recent share of all clicks multiplied by the average site-wide
traffic for that hour of day. A linear regression combines it with the product's recent click
counts, on the same log scale as the error metric.
"""

from typing import NamedTuple

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expm1,
    greatest,
    lead,
    least,
    lit,
    log1p,
    sequence,
    when,
    zeroifnull,
)

from clickrank.functions.instants import HOUR_MS, floor_div, millis_to_timestamp
from clickrank.functions.scoring import sum_or_zero
from clickrank.learning.linear import LinearModel, build_training_set
from clickrank.operators.clicks import filter_countable_clicks
from clickrank.operators.hot_keys import lookup_join
from clickrank.operators.rows import stack
from clickrank.storage import materialize, materialize_with_metrics

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 7 * _HOURS_PER_DAY
_LOOKBACK_HOURS = {
    "last_hour": 1,
    "last_day": _HOURS_PER_DAY,
    "last_week": _HOURS_PER_WEEK,
}


class ForecastMetrics(NamedTuple):
    """Mean squared logarithmic error (MSLE) of the model and two naive baselines."""

    model: float | None
    always_zero: float | None
    previous_hour: float | None


def forecast_clicks(
    clicks: DataFrame, from_ms: int, hours: int = _HOURS_PER_DAY
) -> DataFrame:
    """Forecast clicks for ``hours`` hours from ``from_ms``, for every product clicked before then.

    The regression is fitted on those products over all earlier hours with any site traffic. Each
    hour's forecast uses only clicks before that hour. ``last_hour`` is the previous hour's count.
    """
    target_hours = range(from_ms // HOUR_MS, from_ms // HOUR_MS + hours)
    is_training = col("hour") < target_hours.start
    hourly_clicks = materialize(
        filter_countable_clicks(clicks)
        .filter(col("event_ts_ms") < target_hours.stop * HOUR_MS)
        .groupBy("product_id", floor_div("event_ts_ms", HOUR_MS).alias("hour"))
        .agg(count("*").alias("actual_clicks"))
    )
    seasonal_factors, traffic_metrics = materialize_with_metrics(
        _compute_seasonal_factors(hourly_clicks, target_hours),
        hours=count_if(is_training),
    )
    examples, example_metrics = materialize_with_metrics(
        lookup_join(
            _with_lookback_counts(hourly_clicks, target_hours),
            seasonal_factors,
            "hour",
            skewed_like=hourly_clicks,
        ),
        training=count_if(is_training),
        products=count_if(col("hour") == target_hours.start),
    )

    features = _build_feature_columns()
    model = LinearModel([1.0] + [0.0] * (len(features) - 1), 0.0)
    if example_metrics["training"]:
        # Examples with no clicks in their hour or the prior week are all zeros: use one weighted row.
        inactive_count = (
            example_metrics["products"] * traffic_metrics["hours"]
            - example_metrics["training"]
        )
        inactive_example = clicks.sparkSession.range(1, numPartitions=1).select(
            *(lit(0).alias(name) for name in examples.columns),
            lit(inactive_count).alias("weight")
        )
        weighted_examples = stack(
            examples.filter(is_training).withColumn("weight", lit(1)), inactive_example
        )
        training_set = build_training_set(
            weighted_examples, features, log1p("actual_clicks"), col("weight")
        )
        estimator = LinearRegression(weightCol="weight", solver="normal", regParam=1e-4)
        model = LinearModel.of(estimator.fit(training_set))
    return examples.filter(~is_training).select(
        "product_id",
        millis_to_timestamp(col("hour") * HOUR_MS).alias("hour_start"),
        "actual_clicks",
        expm1(greatest(model.apply(features), lit(0.0))).alias("predicted_clicks"),
        "last_hour",
    )


def evaluate_forecast(forecast: DataFrame) -> ForecastMetrics:
    """Compute the MSLE of the model and baselines from a :func:`forecast_clicks` result."""
    predictions = col("predicted_clicks"), lit(0), col("last_hour")
    errors = [avg((log1p(pred) - log1p("actual_clicks")) ** 2) for pred in predictions]
    return ForecastMetrics(*forecast.agg(*errors).first())


def _with_lookback_counts(hourly_clicks: DataFrame, target_hours: range) -> DataFrame:
    """Return hourly and lookback click counts for products seen in the training period.

    There is a row for every target hour, and for every earlier hour up to a week after a click.
    """
    hour = col("hour")
    product_window = Window.partitionBy("product_id").orderBy("hour")
    next_click_hour = least(lead(hour).over(product_window), lit(target_hours.start))
    training_hours = sequence(hour, least(next_click_hour - 1, hour + _HOURS_PER_WEEK))
    forecast_hours = when(
        next_click_hour == target_hours.start, lit(list(target_hours))
    ).otherwise(array())
    lookback_counts = {
        name: zeroifnull(
            F.sum("actual_clicks").over(
                product_window.rangeBetween(-lookback_hours, -1)
            )
        )
        for name, lookback_hours in _LOOKBACK_HOURS.items()
    }
    return (
        hourly_clicks.withColumns(
            {
                "hours": when(
                    hour < target_hours.start, concat(training_hours, forecast_hours)
                ),
                "is_known": F.min(hour).over(product_window) < target_hours.start,
            }
        )
        .filter("is_known")
        .withColumn("listed", explode(coalesce("hours", array(hour))))
        .withColumn("actual_clicks", when(col("listed") == hour, col("actual_clicks")))
        .groupBy("product_id", col("listed").alias("hour"))
        .agg(sum_or_zero("actual_clicks").alias("actual_clicks"))
        .withColumns(lookback_counts)
    )


def _compute_seasonal_factors(
    hourly_clicks: DataFrame, target_hours: range
) -> DataFrame:
    """Return the ratio of an hour's expected site-wide clicks to the prior day's and week's totals.

    Covers target hours and hours with traffic. Expected clicks are the prior week's mean for the
    same hour of day, falling back to its mean over all hours with traffic.
    """
    lag_hours, clicks = col("ago"), col("clicks")
    same_hour_mean = avg(
        when((lag_hours > 0) & (lag_hours % _HOURS_PER_DAY == 0), clicks)
    )
    expected_clicks = coalesce(same_hour_mean, avg(when(lag_hours > 0, clicks)))

    def compute_factor(lookback_hours: int) -> Column:
        return zeroifnull(
            expected_clicks / F.sum(when(lag_hours.between(1, lookback_hours), clicks))
        )

    return (
        hourly_clicks.groupBy("hour")
        .agg(F.sum("actual_clicks").alias("clicks"))
        .withColumn("ago", explode(sequence(lit(0), lit(_HOURS_PER_WEEK))))
        .withColumn("hour", col("hour") + lag_hours)
        .transform(
            stack,
            hourly_clicks.sparkSession.range(
                target_hours.start, target_hours.stop
            ).toDF("hour"),
        )
        .groupBy("hour")
        .agg(
            bool_or(lag_hours == 0).alias("has_traffic"),
            compute_factor(_HOURS_PER_DAY).alias("day_scale"),
            compute_factor(_HOURS_PER_WEEK).alias("week_scale"),
        )
        .filter(
            col("has_traffic")
            | col("hour").between(target_hours.start, target_hours.stop - 1)
        )
        .drop("has_traffic")
    )


def _build_feature_columns() -> list[Column]:
    expected_from_week = col("last_week") * col("week_scale")
    return [
        log1p(expected_from_week),
        expected_from_week / (1 + expected_from_week),
        log1p(col("last_day") * col("day_scale")),
        log1p("last_hour"),
    ]
