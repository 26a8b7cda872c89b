"""Spark session settings that limit the operators' executor memory and disk usage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from waybill.llm.arrays import BATCH_BYTES

_EAGER_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action in this context instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_EAGER_SHUFFLE_CLEANUP)
    spark.conf.set(_EAGER_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_EAGER_SHUFFLE_CLEANUP, previous_value)
