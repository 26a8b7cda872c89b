"""Spark session setup and shared scratch storage for truncating lineage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Row count below which a group in a running aggregate is not worth splitting.
MIN_SLICE_ROWS = "spark.waybill.minSliceRows"
# Number of interdependent changes that one task evaluates sequentially.
BLOCK_ROWS = "spark.waybill.blockRows"
# Number of micro-batches between compactions (full rewrites) of a table maintained by a stream.
COMPACTION_INTERVAL = "spark.waybill.foldEveryBatches"

# Target file size for stored tables. Changing a single row rewrites a whole file.
FILE_BYTES = "spark.waybill.fileBytes"
# Initial number of hash partitions for streaming state.
STATE_PARTITIONS = "spark.waybill.statePartitions"
# Tables up to this size are joined to a batch directly, without prefiltering on the batch's keys.
SMALL_TABLE_BYTES = "spark.waybill.smallTableBytes"

_DEFAULTS = {
    MIN_SLICE_ROWS: 10_000,
    BLOCK_ROWS: 10_000,
    COMPACTION_INTERVAL: 16,
    FILE_BYTES: 64 * 2**20,
    STATE_PARTITIONS: 16,
    SMALL_TABLE_BYTES: 10 * 2**20,
}

# Directories written by `materialize` within the innermost `scratch_scope`.
_SCRATCH_SCOPE: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)

# Skip the extra _SUCCESS file: a commit, or the write call returning, already signals completion.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting skewed partitions is worthwhile even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state never expires, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative jobs plan many similar queries: cache their generated code, keep explain output short,
    # and skip recording the Python call site of every column.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("waybill").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_int_setting(spark: SparkSession, name: str) -> int:
    """Return an integer waybill setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is accurate for file scans but can be far too high for joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If it is unset, creates a temporary directory in local mode and raises `RuntimeError` otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waybill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path for this application under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark).rstrip('/')}/waybill-{app_id}/{prefix}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, location: str):
    """Convert a location string to a Hadoop `Path`."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def get_file_system(spark: SparkSession, path):
    """Return the Hadoop `FileSystem` for a path."""
    return path.getFileSystem(spark._jsc.hadoopConfiguration())


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to scratch storage as Parquet and read them back using `spark` (default: their own session).

    The result survives executor loss. Unlike an RDD checkpoint, Parquet allows downstream column
    pruning and gives the optimizer an actual size instead of an estimate that compounds with
    every join in a loop. The directory is deleted when the enclosing `scratch_scope` exits or,
    outside a scope, when the application ends.
    """
    spark = spark or rows.sparkSession
    location = new_scratch_path(spark, "rows")
    rows.write.options(**WRITE_OPTIONS).parquet(location, partitionBy=partition_by)
    if (scope := _SCRATCH_SCOPE.get()) is not None:
        scope.append(location)
    else:
        path = hadoop_path(spark, location)
        get_file_system(spark, path).deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the directories written by `materialize` in this context and delete them on exit.

    Yields a function that materializes in the outer scope, for results that must outlive this one.
    """
    outer_context, locations = copy_context(), []
    token = _SCRATCH_SCOPE.set(locations)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _SCRATCH_SCOPE.reset(token)
        for path in map(partial(hadoop_path, spark), locations):
            get_file_system(spark, path).delete(path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run a few independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply `action` concurrently to each item of a small collection."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
