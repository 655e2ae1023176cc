"""Broadcast this package's objects to executors that do not have the package installed."""

from __future__ import annotations

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class _PickleByValue:
    """Wrapper that unpickles to its value. Broadcasts use plain pickle, which only serializes classes by reference."""

    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def broadcast_value(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size. Each Python worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
