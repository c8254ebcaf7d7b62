"""Intermediate results in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starcart.sources.files import NO_SUCCESS_MARKER_OPTIONS, Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_temp_folder()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs with no explicit output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a cache or an RDD checkpoint, the files
    also give downstream steps column pruning, filter pushdown and accurate size statistics for join
    planning. They are kept until the enclosing `scratch_scope` exits or, without one, the application does.
    """
    spark = df.sparkSession
    path = f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so it does not accumulate in long-running jobs."""
    with Location(spark, get_shared_folder(spark)).work_folder("work") as folder:
        token = _scope_folder.set(folder.path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block.

    Shuffle files otherwise remain until the next garbage collection, so a chain of `materialize` steps
    would need enough disk space for all its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@functools.cache
def _create_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='starcart-')}"


def _get_application_folder(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if cache_key not in _application_folders:
        _application_folders[cache_key] = (
            Location(spark, cache_key[1]).new_work_folder("work").path
        )
    return _application_folders[cache_key]
