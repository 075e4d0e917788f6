"""Executor setup for the few transformations that run in Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.session import apply_defaults
from marketlens.sources.folders import Folder
from marketlens.sources.scratch import create_scratch_dir

_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}
_STALL_SECONDS = 1.0
_BYTES_PER_STALL = 8 << 20
_MAX_BYTES_AHEAD = 128 << 20

Transform = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def map_batches(
    df: DataFrame, transform: Transform, schema: StructType | str
) -> DataFrame:
    """Wrap ``mapInArrow`` for transforms that import this package or produce large output."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: transform_with_read_ahead(transform, batches), schema
    )


def transform_with_read_ahead(
    transform: Transform, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply a transform, prefetching a bounded amount of input whenever its output stalls.

    Input and output share one TCP connection. If the buffers fill in both directions at once, Linux
    can miss that the output is writable again, and the task then hangs until more input is read.
    """
    source, prefetched = iter(batches), deque()
    read_lock = threading.Lock()
    finished = threading.Event()
    in_flight_index: int | None = None

    def next_batch() -> pa.RecordBatch | None:
        with read_lock:
            return prefetched.popleft() if prefetched else next(source, None)

    def read_ahead() -> None:
        with read_lock:
            byte_budget = min(
                _BYTES_PER_STALL,
                _MAX_BYTES_AHEAD - sum(batch.nbytes for batch in prefetched),
            )
            while byte_budget > 0 and (batch := next(source, None)) is not None:
                prefetched.append(batch)
                byte_budget -= batch.nbytes

    def watch_for_stalls() -> None:
        previous_index = None
        while not finished.wait(_STALL_SECONDS):
            if previous_index is not None and previous_index == in_flight_index:
                read_ahead()
            previous_index = in_flight_index

    with ThreadPoolExecutor(1) as pool:
        watchdog = pool.submit(watch_for_stalls)
        try:
            for in_flight_index, result in enumerate(transform(iter(next_batch, None))):
                yield result
                in_flight_index = None
        finally:
            finished.set()
        # Propagate read-ahead errors so they are not mistaken for the end of the input.
        watchdog.result()


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on every executor and limit the Arrow batch size."""
    apply_defaults(spark)
    apply_defaults(spark, _BATCH_DEFAULTS)
    package_dir = Path(__file__).resolve().parent
    with _lock:
        # If the package was imported from an archive, spark-submit has already distributed it.
        if package_dir.is_dir() and spark.sparkContext not in _prepared_contexts:
            folder = Folder(spark, create_scratch_dir(spark))
            archive_name = f"{package_dir.name}.zip"
            folder.create(archive_name, _archive_package(package_dir))
            spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")
            _prepared_contexts.add(spark.sparkContext)


def _archive_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
