"""Broadcast support for objects defined in this package."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession


@contextmanager
def broadcast[Value](
    spark: SparkSession, value: Value
) -> Iterator[Callable[[], Value]]:
    """Broadcast ``value`` for jobs run inside the block, yielding a function that loads a task-local copy.

    Uses cloudpickle because Spark's default broadcast pickles classes by reference, which would require
    this library to be installed on the executors.
    """
    broadcast_var = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    try:
        yield lambda: pickle.loads(broadcast_var.value)
    finally:
        broadcast_var.destroy()
