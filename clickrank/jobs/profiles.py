"""Batch job that refreshes user profiles."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from clickrank.operators.shoppers import user_features
from clickrank.sinks.profiles import ProfileStore, publish_profiles
from clickrank.sinks.warehouse import Table


def refresh_profiles(
    clicks: DataFrame,
    orders: DataFrame,
    table: Table,
    store: ProfileStore,
    as_of: datetime | None = None,
) -> None:
    """Rebuild the user feature table at ``as_of`` (default: now) and publish its rows.

    If either step fails, the store keeps its previous profiles and the job is safe to rerun.
    """
    table.replace(user_features(clicks, orders, as_of or datetime.now(UTC)))
    publish_profiles(table.read(), store)
