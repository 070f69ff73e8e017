"""Commands for model training and batch inference on the warehouse's raw tables."""

from datetime import UTC, datetime, time

from clickrank.commands.deployment import WAREHOUSE_SETTINGS, Deployment, command
from clickrank.jobs import learning
from clickrank.learning import weights


@command(*WAREHOUSE_SETTINGS)
def fit_weights(at: Deployment) -> None:
    """Print the click and order weights that best predict the next hour's sales."""
    examples = weights.build_sales_examples(
        at.warehouse.clicks.read(), at.orders_with("order_ts")
    )
    print(weights.fit_weights(examples))


@command(*WAREHOUSE_SETTINGS, "model", "day")
def train_recommender(at: Deployment) -> None:
    """Train the recommender on the clicks before --day, and evaluate it on the rest."""
    learning.train_recommender(
        at.warehouse.clicks.read(), at.model, _get_cutoff_time(at)
    )


@command(*WAREHOUSE_SETTINGS, "model", "top", "output")
def recommend_to_users(at: Deployment) -> None:
    """Recommend unseen products to every user with the saved recommender."""
    at.emit(
        learning.recommend_to_users(
            at.warehouse.clicks.read(), at.model, at.settings.top
        )
    )


@command(*WAREHOUSE_SETTINGS, "model", "day")
def train_propensity(at: Deployment) -> None:
    """Train the purchase propensity model on data before --day, and evaluate it on that day."""
    sources = at.warehouse.clicks.read(), at.orders_with("user_id", "order_ts")
    learning.train_propensity(*sources, at.model, _get_cutoff_time(at))


@command(*WAREHOUSE_SETTINGS, "model", "day", "output")
def score_propensity(at: Deployment) -> None:
    """Predict purchase probabilities for one day's clicks with the saved model."""
    day = at.settings.required("day")
    at.emit(learning.score_propensity(at.warehouse.clicks.read(), at.model, day))


@command(*WAREHOUSE_SETTINGS, "model")
def train_segments(at: Deployment) -> None:
    """Cluster users into segments by the categories they click."""
    learning.train_segments(at.warehouse.clicks.read(), at.model)


@command(*WAREHOUSE_SETTINGS, "model", "output")
def assign_segments(at: Deployment) -> None:
    """Assign every user to the nearest saved segment."""
    at.emit(learning.assign_segments(at.warehouse.clicks.read(), at.model))


@command(*WAREHOUSE_SETTINGS, "model", "day")
def train_vectors(at: Deployment) -> None:
    """Train product embeddings on the clicks before --day."""
    learning.train_vectors(at.warehouse.clicks.read(), at.model, _get_cutoff_time(at))


@command(*WAREHOUSE_SETTINGS, "model", "day", "output")
def forecast_clicks(at: Deployment) -> None:
    """Forecast clicks for each hour of one day from the clicks before that hour."""
    at.emit(
        learning.forecast_clicks(
            at.warehouse.clicks.read(), at.model, _get_cutoff_time(at)
        )
    )


@command("model")
def show_quality(at: Deployment) -> None:
    """Print the holdout metrics of the saved recommender, propensity model or forecast."""
    print(learning.load_model_metrics(at.model))


def _get_cutoff_time(at: Deployment) -> datetime:
    return datetime.combine(at.settings.required("day"), time(), UTC)
