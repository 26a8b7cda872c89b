"""Lightweight row counts and checksums for verifying that a table was fully copied to another store."""

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from waybill.functions.nulls import coalesce_zero

# Prime modulus for key checksums, set by long-standing business convention.
CHECKSUM_MODULUS = 97

# Observed metrics arrive in a listener event, which Spark may drop under heavy load.
_TIMEOUT_SECONDS = 60


class ReconciliationError(RuntimeError):
    """Raised when the stored rows do not reconcile with the expected rows."""


def key_checksum(key: Column) -> Column:
    """Sum `key % CHECKSUM_MODULUS`, each remainder keeping its key's sign. The result is additive across fragments."""
    return coalesce_zero(F.sum(key % CHECKSUM_MODULUS))


def compute_checksums(
    df: DataFrame, key: str, *group_cols: str, **labels: str | int
) -> DataFrame:
    """Return the given labels, `row_count` and `checksum` for the whole table, or per group if `group_cols` is given."""
    return df.groupBy(*group_cols).agg(
        *(F.lit(value).alias(name) for name, value in labels.items()),
        F.count("*").alias("row_count"),
        key_checksum(F.col(key)).alias("checksum"),
    )


class ChecksumObserver:
    """Collects a DataFrame's row count and key checksum during a write, avoiding a second scan.

    If `conditions` are given, metrics are collected separately for the rows that match each one.
    """

    def __init__(self, df: DataFrame, key: str, conditions: Sequence[Column] = ()):
        self._rows = df
        self._key = key
        self._observation = None
        self._parts = conditions or [F.lit(True)]
        self._seen = {}

    def watched(self) -> DataFrame:
        """Return the observed DataFrame. Pass it directly to one writer: in the final stage, retried tasks count once."""
        self._observation, metrics = Observation(), []
        for index, condition in enumerate(self._parts):
            metrics.append(F.count(F.when(condition, 1)).alias(f"row_count_{index}"))
            metrics.append(
                key_checksum(F.when(condition, F.col(self._key))).alias(
                    f"checksum_{index}"
                )
            )
        return self._rows.observe(self._observation, *metrics)

    def figures(self, index: int = 0) -> tuple[int, int]:
        """Return a condition's row count and checksum. Falls back to a scan if no write was observed, e.g. on resume."""
        observation, self._observation = self._observation, None
        if observation is not None:
            fetch_thread = threading.Thread(
                target=lambda: self._seen.update(observation.get), daemon=True
            )
            fetch_thread.start()
            fetch_thread.join(_TIMEOUT_SECONDS)
        if self._seen:
            return self._seen[f"row_count_{index}"], self._seen[f"checksum_{index}"]
        return tuple(
            compute_checksums(self._rows.filter(self._parts[index]), self._key).first()
        )
