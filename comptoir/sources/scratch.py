"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

import functools
import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from comptoir.session import is_local
from comptoir.sources import storage

log = logging.getLogger(__name__)

_scoped_scratch_folder: ContextVar[storage.TemporaryFolder | None] = ContextVar(
    "area", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="comptoir-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for output that should outlive the application."""
    folder = storage.unique_path(get_shared_folder(spark), prefix)
    log.info("No output folder was given; writing to %s", folder)
    return folder


def temporary_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the current scope or the application exits."""
    scratch_folder = _scoped_scratch_folder.get() or _get_application_scratch_folder(
        spark, get_shared_folder(spark)
    )
    return storage.unique_path(scratch_folder.path, "table")


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged within this context on exit. Publish results before exiting."""
    scratch_folder = storage.TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_scratch_folder.set(scratch_folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        scratch_folder.remove()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and return a scan of the result.

    This truncates lineage in a way that survives executor loss, and gives Spark accurate
    size statistics for planning downstream joins.
    """
    spark = rows.sparkSession
    path = temporary_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@functools.lru_cache(maxsize=8)
def _get_application_scratch_folder(
    spark: SparkSession, parent: str
) -> storage.TemporaryFolder:
    return storage.TemporaryFolder(spark, parent)
