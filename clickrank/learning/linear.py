"""Linear models, fitted by MLlib and applied as plain column expressions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, lit

from clickrank.storage import materialize


class LinearModel(NamedTuple):
    """Linear model parameters: one coefficient per feature and an intercept."""

    coefficients: list[float]
    intercept: float

    @classmethod
    def of(cls, fitted_model) -> "LinearModel":
        """Extract the parameters of a fitted MLlib regression model."""
        return cls(fitted_model.coefficients.toArray().tolist(), fitted_model.intercept)

    def apply(self, features: Sequence[Column]) -> Column:
        terms = zip(features, self.coefficients, strict=True)
        return sum((feature * weight for feature, weight in terms), lit(self.intercept))


def build_training_set(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Build MLlib's ``features, label, weight`` input, merging duplicates into weighted rows."""
    feature_columns = {
        f"feature_{index}": feature.cast("double")
        for index, feature in enumerate(features)
    }
    weighted_examples = materialize(
        df.withColumns(feature_columns)
        .groupBy(*feature_columns, label.cast("double").alias("label"))
        .agg((count("*") if weight is None else F.sum(weight)).alias("weight"))
    )
    return weighted_examples.select(
        array_to_vector(array(*feature_columns)).alias("features"), "label", "weight"
    )
