"""Store intermediate data in the cluster's shared directory so that it survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_CHECKPOINT_INTERVAL = 5
_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder that lasts
    until the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="auditloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if urlparse(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir or new_scratch_dir(spark, "job")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint.

    A DataFrame previously returned by this function is not checkpointed again.
    """
    if df not in _materialized:
        get_shared_dir(df.sparkSession)
        df = df.checkpoint()
        _materialized.add(df)
    return df


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so the optimizer estimates size from the files."""
    path = new_scratch_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark clean up the shuffle files of each query in the block as soon as it finishes.

    Use this for steps whose results are written to storage. Their shuffle files would otherwise
    remain on disk until the driver runs garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def checkpoint_iteration(state: DataFrame, iteration: int) -> DataFrame:
    """Truncate the lineage of ``state`` after an iteration. Iterations are numbered from 1.

    A checkpoint inherits its plan's size estimate, which every join multiplies until big-integer
    arithmetic dominates optimizer time. Periodically writing Parquet resets the estimate.
    """
    return (
        materialize(state)
        if iteration % _PARQUET_CHECKPOINT_INTERVAL
        else materialize_as_parquet(state)
    )
