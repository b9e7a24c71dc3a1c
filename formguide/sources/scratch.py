"""Working space in the shared folder that the session names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from formguide.sources import folders

_scratch_scope: ContextVar[str | None] = ContextVar("scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formguide-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


@lru_cache(maxsize=8)
def _get_intermediates_folder(spark: SparkSession, shared: str) -> str:
    folder = f"{shared}/intermediates-{uuid4().hex}"
    folders.create_temp_folder(spark, folder)
    return folder


def temporary_path(spark: SparkSession) -> str:
    """Return a unique shared path that is cleaned up when the active scratch scope or the application exits."""
    return f"{_scratch_scope.get() or _get_intermediates_folder(spark, get_shared_folder(spark))}/{uuid4().hex}"


def scoped_temp_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates a shared temporary directory and deletes it on exit."""
    return folders.short_lived(
        spark, _get_intermediates_folder(spark, get_shared_folder(spark))
    )


@contextmanager
def releasing_intermediates(spark: SparkSession) -> Iterator[None]:
    """Open a scratch scope. Anything this thread materializes inside it is deleted on exit."""
    with scoped_temp_folder(spark) as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table, kept until the active scratch scope or the application exits.

    Unlike a cache, the table survives executor loss. It also gives downstream steps column pruning
    and accurate size statistics, which Spark uses to decide whether to broadcast it in a join.
    """
    return _write_and_reload(df, temporary_path(df.sparkSession))


def apply_materialized_steps(
    df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply one or more ``steps`` in order, materializing each result as the input to the next.

    A step's intermediates and the previous step's result are deleted once its own result is written,
    so at most two results are on disk regardless of the number of steps.
    """
    spark = df.sparkSession
    final_path = temporary_path(df.sparkSession)
    with ExitStack() as stack:
        for number, step in enumerate(steps, 1):
            with stack.pop_all(), releasing_intermediates(spark):
                path = (
                    final_path
                    if number == len(steps)
                    else f"{stack.enter_context(scoped_temp_folder(spark))}/rows"
                )
                df = _write_and_reload(step(df), path)
    return df


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitioning and row order."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
