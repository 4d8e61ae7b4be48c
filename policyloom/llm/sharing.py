"""Broadcast this package's objects to executors that do not have the package installed."""

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definition. Each Python worker unpickles it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)
