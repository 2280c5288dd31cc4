"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are materialized there as tables, which truncates their lineage, avoids
recomputation in later steps and lets them survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wickline import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_dirs: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_current_scratch_dir(spark: SparkSession) -> str:
    if scope_dir := _scope.get():
        return scope_dir
    app_id = spark.sparkContext.applicationId
    shared_dir = get_shared_dir(spark)
    if (app_id, shared_dir) not in _application_dirs:
        app_dir = f"{shared_dir.rstrip('/')}/wickline-{uuid.uuid4().hex}"
        files.create_temp_folder(spark, app_dir)
        _application_dirs[app_id, shared_dir] = app_dir
    return _application_dirs[app_id, shared_dir]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up a block's scratch data on exit. Intended for long-running applications.

    Results created in the block must be written or collected before it exits.
    """
    with files.staging_folder(spark, _get_current_scratch_dir(spark)) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is valid until the enclosing `scratch_scope` exits or, without one, the application ends."""
    return f"{_get_current_scratch_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
