"""Broadcast fitted models to Spark tasks."""

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a bounded-size model along with its code, and return a loader that gives each task its own copy."""
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(broadcast_model.value)
