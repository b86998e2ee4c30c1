"""Materialization of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.files import TemporaryDirectory

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_app_temp_dirs: dict[str, TemporaryDirectory] = {}
_app_temp_dirs_lock = threading.Lock()
_scoped_temp_dir: ContextVar[TemporaryDirectory | None] = ContextVar(
    "block_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def _get_app_temp_dir(spark: SparkSession) -> TemporaryDirectory:
    with _app_temp_dirs_lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        if checkpoint_dir not in _app_temp_dirs:
            _app_temp_dirs[checkpoint_dir] = TemporaryDirectory(spark, checkpoint_dir)
        return _app_temp_dirs[checkpoint_dir]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, valid until the scratch scope or application ends."""
    temp_dir = _scoped_temp_dir.get() or _get_app_temp_dir(spark)
    return f"{temp_dir.path}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, so streams don't accumulate them."""
    temp_dir = TemporaryDirectory(spark, get_checkpoint_dir(spark))
    token = _scoped_temp_dir.set(temp_dir)
    try:
        yield
    finally:
        _scoped_temp_dir.reset(token)
        temp_dir.remove()


def materialize(
    rows: DataFrame, schema: StructType | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, optionally with a different ``schema``.

    Like a checkpoint, this truncates the lineage. Unlike a checkpoint, it allows column pruning on
    later reads and gives Spark accurate size statistics for choosing a join strategy. ``options``
    are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(schema or rows.schema).parquet(path)
