"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

They survive the loss of any executor. Each gets a new folder, and only such folders are ever removed: when the
application ends, or earlier at the end of a `scratch_scope`.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.storage import files

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder accessible to all executors, and return its path."""
    folder = f"{_get_checkpoint_dir(spark)}/tillhouse-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.locate(spark, folder)
    file_system.mkdirs(hadoop_path)
    scope_folders = _scoped_folders.get()
    if scope_folders is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so that long-running streams do not accumulate them."""
    scope_folders: list[str] = []
    token = _scoped_folders.set(scope_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scope_folders:
            file_system, hadoop_path = files.locate(spark, folder)
            file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly compute `df` once and return it with truncated lineage, in `spark` (by default its own session).

    The result is written as Parquet, so downstream steps benefit from column pruning and Spark has accurate size
    statistics when deciding whether to use a broadcast join.
    """
    spark = spark or df.sparkSession
    folder = f"{create_scratch_folder(spark)}/rows"
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
