"""Model broadcasting for Spark tasks."""

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")
MOST_BYTES = 1 << 28


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Check a model's size, broadcast it and return a loader that deserializes it once per Python worker.

    A plain broadcast pickles the model's class by reference, which fails on executors without this package.
    """
    serialized = cloudpickle.dumps(model)
    if len(serialized) > MOST_BYTES:
        raise ValueError(
            f"A model of {len(serialized)} bytes is too large to broadcast; the limit is {MOST_BYTES}."
        )
    broadcast = spark.sparkContext.broadcast({"packed": serialized})

    def load_model() -> Model:
        cache = broadcast.value
        if "packed" in cache:
            cache["model"] = pickle.loads(cache.pop("packed"))
        return cache["model"]

    return load_model
