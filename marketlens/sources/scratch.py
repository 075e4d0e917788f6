"""Intermediate results on shared storage, where they survive executor loss.

Everything is written under the directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import is_single_machine
from marketlens.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Snappy, the default, only compresses repeated byte sequences, so it does not shrink ID columns.
PARQUET_CODEC = "zstd"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory. Only single-machine sessions fall back to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="marketlens-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted when the application exits.

    Unlike a checkpoint, a table gives Spark size statistics at planning time. A small table can
    then be broadcast without first shuffling the other side of the join.
    """
    return Staging(df.sparkSession).keep(df)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    location = f"{get_shared_dir(spark)}/marketlens-{uuid.uuid4().hex}"
    folder = Folder(spark, location)
    folder.file_system.mkdirs(folder.path)
    folder.file_system.deleteOnExit(folder.path)
    return location


class Staging:
    """A Parquet staging area for results reused by many queries, each reading few columns."""

    def __init__(self, spark: SparkSession, codec: str | None = None):
        self._spark = spark
        self._codec = codec
        self._location = create_scratch_dir(spark)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to the staging area and return a DataFrame that reads it back."""
        path = f"{self._location}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression=self._codec)
        return self._spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the staging directory."""
        folder = Folder(self._spark, self._location)
        folder.file_system.cancelDeleteOnExit(folder.path)
        folder.file_system.delete(folder.path, True)


@contextmanager
def staging(spark: SparkSession, codec: str | None = None) -> Iterator[Staging]:
    """Yield a staging area that is deleted when the block exits."""
    staging_area = Staging(spark, codec)
    try:
        yield staging_area
    finally:
        staging_area.discard()
