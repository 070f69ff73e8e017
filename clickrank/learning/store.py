"""Versioned storage for trained models, so that other jobs can load them."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from clickrank.storage import Folder

_RELEASE_PREFIX = "released-"


@dataclass(frozen=True)
class ModelStore:
    """Stores each version of a model in an immutable subdirectory of ``path``.

    Jobs keep using the previous version while a new one is being trained, or if training fails.
    """

    spark: SparkSession
    path: str

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield the path for a new version, and mark it as released if the block succeeds."""
        version = Folder(self.spark, self.path).new_child(
            f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
        yield f"{self.path}/{version}"
        Folder(self.spark, f"{self.path}/{_RELEASE_PREFIX}{version}").create()

    def current(self) -> str:
        """Return the path of the latest released version."""
        marker = Folder(self.spark, self.path).last_child(f"{_RELEASE_PREFIX}*")
        if marker is None:
            raise FileNotFoundError(f"no model has been trained under {self.path}")
        return f"{self.path}/{marker.removeprefix(_RELEASE_PREFIX)}"
