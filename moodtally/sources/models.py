"""A register of models: which one is in use, and all that were before.

The register is a folder with a saved model for each version.  A model is in
use from the moment its version is published, and earlier ones stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from moodtally.operators import naive_bayes as NB
from moodtally.sources import versions


def publish(spark: SparkSession, register: str, model: PipelineModel) -> str:
    """Put ``model`` to use; returns where it is saved."""
    return versions.replace(spark, register, lambda path, current: NB.save(model, path))


def current(spark: SparkSession, register: str) -> str | None:
    """Where the model in use is saved, None for an empty register."""
    return versions.newest(spark, register)[1]


def in_use(
    spark: SparkSession, first: Callable[[], PipelineModel], register: str | None = None
) -> Callable[[], tuple[str, PipelineModel]]:
    """A function that names and returns the model in use whenever it is called.

    Until ``register`` has a model, or without a register, that is the one that
    ``first`` returns.  Models are loaded when they change.
    """
    loaded: dict[str, PipelineModel] = {}

    def model() -> tuple[str, PipelineModel]:
        path = current(spark, register) if register else None
        name = path.rsplit("/", 1)[1] if path else "first"
        if name not in loaded:
            found = NB.load(path) if path else first()
            loaded.clear()
            loaded[name] = found
        return name, loaded[name]

    return model
