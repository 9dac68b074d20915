"""Fault injection helpers that interrupt a job at a chosen point to test recovery on restart."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException


class Stopped(Exception):
    """Raised to simulate a job's process being killed."""


@contextmanager
def stopping(
    owner: object, name: str, when: Callable[..., object] = lambda *_: True
) -> Iterator[None]:
    """Inject a failure after a call to ``owner.name`` whose arguments satisfy ``when``, and assert the block raises it."""
    original = getattr(owner, name)

    def call_and_raise(*args, **kwargs):
        result = original(*args, **kwargs)
        if when(*args):
            raise Stopped("stopped on purpose")
        return result

    with mock.patch.object(owner, name, call_and_raise):
        with pytest.raises(
            (Stopped, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def simulate_executor_loss(spark) -> None:
    """Drop all cached blocks and shuffle outputs, as Spark does when an executor is lost."""
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
