"""Atomic publication of a job's output.

Each run writes to a new numbered directory and creates a marker file last::

    output/00000001-full/_PUBLISHED
    output/00000002-full/                 incomplete; never read
    output/00000003-full/_PUBLISHED       current

Readers only see directories with a marker, so a failure at any point leaves the previous release
current, and a rerun starts from an empty directory. Nothing is overwritten or deleted: retention
of earlier releases is up to the owner. An output directory supports a single writer at a time; a
job fails instead of publishing if another job has started a newer release.

A run first claims its number with a file in ``output/_started``. Claim numbers are contiguous, so
the latest release is found with a few existence checks instead of a directory listing.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.sources.folders import Folder
from marketlens.sources.scratch import PARQUET_CODEC

log = logging.getLogger(__name__)

PUBLISHED_MARKER = "_PUBLISHED"
_CLAIMS_DIR = "_started"
_FOLDER_NAME = re.compile(r"(\d{8,})-([\w.-]+)")


@dataclass(frozen=True)
class Release:
    """A directory of named datasets written by a single run."""

    spark: SparkSession
    root: str
    number: int
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.label}"

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    def location(self, dataset: str, file_format: str = "parquet") -> str:
        """Return the path of a dataset's directory."""
        return f"{self.path}/{dataset}.{file_format}"

    def has(self, dataset: str) -> bool:
        """Return whether the release contains a Parquet dataset with this name."""
        return Folder(self.spark, self.path).has(f"{dataset}.parquet")

    def write(
        self, dataset: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a dataset as Parquet and return a DataFrame that reads it back.

        If ``partition_by`` is set, the output is partitioned by that column. Rows are evenly
        range-partitioned first, so a rare value produces few files and a hot one spans many tasks.
        """
        if partition_by:
            df = df.repartitionByRange(partition_by, F.xxhash64(*df.columns))
        writer = df.write.option("compression", PARQUET_CODEC)
        writer.parquet(self.location(dataset), partitionBy=partition_by)
        log.info("wrote %s", self.location(dataset))
        return self.read(dataset, df.schema)

    def read(self, dataset: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet dataset. Passing ``schema`` skips schema inference."""
        if schema is None:
            return self.spark.read.parquet(self.location(dataset))
        return (
            self.spark.read.schema(schema)
            .parquet(self.location(dataset))
            .select(schema.names)
        )


class Releases:
    """The releases in one output directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = str(root).rstrip("/")
        self._folder = Folder(spark, self._root)
        self._last_seen = 0

    def newest_first(self) -> Iterator[Release]:
        """Iterate over the published releases, newest first."""
        return (release for release in self._started() if self._is_published(release))

    def latest(self) -> Release | None:
        """Return the latest published release, or ``None`` if there is none."""
        return next(self.newest_first(), None)

    def current(self) -> Release:
        """Return the latest published release, raising ``FileNotFoundError`` if there is none."""
        release = self.latest()
        if release is None:
            raise FileNotFoundError(f"nothing has been published in {self._root}")
        return release

    def find(self, label: str) -> Release | None:
        """Return the latest published release with this label, or ``None`` if there is none."""
        candidates = (
            release
            for release in self._listed(f"[0-9]*-{label}")
            if release.label == label
        )
        return next(filter(self._is_published, candidates), None)

    def read_all(self, dataset: str) -> DataFrame:
        """Read an append-only dataset across all published releases."""
        schema = self.current().read(dataset).schema
        paths = [release.location(dataset) for release in self.newest_first()]
        return self._spark.read.schema(schema).parquet(*paths)

    @contextmanager
    def publish(self, label: str = "full") -> Iterator[Release]:
        """Start a release, and publish it if the block exits without an error."""
        release = Release(
            self._spark, self._root, (self._last_claim() or self._adopt()) + 1, label
        )
        if not _FOLDER_NAME.fullmatch(release.name):
            raise ValueError(
                f"label {label!r} may only hold letters, digits, '_', '.' and '-'"
            )
        self._folder.create(_claim_path(release.number), label.encode())
        self._last_seen = release.number
        yield release
        if self._folder.has(_claim_path(release.number + 1)):
            raise RuntimeError(f"another job has started writing to {self._root}")
        self._folder.touch(f"{release.name}/{PUBLISHED_MARKER}")
        log.info("published %s", release.path)

    def _is_published(self, release: Release) -> bool:
        return self._folder.has(f"{release.name}/{PUBLISHED_MARKER}")

    def _started(self) -> Iterator[Release]:
        """Yield all releases, published or not, newest first, reading claim files lazily."""
        last_number = self._last_claim()
        if not last_number:
            yield from self._listed()
        for number in range(last_number, 0, -1):
            label = self._folder.read(_claim_path(number)).decode()
            yield Release(self._spark, self._root, number, label)

    def _last_claim(self) -> int:
        """Find the highest claimed number by exponential search from the last number seen."""
        last_number, step = self._last_seen, 1
        while self._folder.has(_claim_path(last_number + step)):
            last_number, step = last_number + step, 2 * step
        while step := step // 2:
            last_number += step * self._folder.has(_claim_path(last_number + step))
        self._last_seen = last_number
        return last_number

    def _adopt(self) -> int:
        """Backfill missing claim files, e.g. for copied releases, and return the highest number.

        Claim 1 is written last, so the claims from an interrupted backfill are ignored.
        """
        labels = {release.number: release.label for release in self._listed()}
        for number in range(max(labels, default=0), 0, -1):
            if not self._folder.has(_claim_path(number)):
                self._folder.create(
                    _claim_path(number), labels.get(number, "").encode()
                )
        return max(labels, default=0)

    def _listed(self, pattern: str = "[0-9]*") -> list[Release]:
        matches = filter(None, map(_FOLDER_NAME.fullmatch, self._folder.names(pattern)))
        releases = [
            Release(self._spark, self._root, int(match[1]), match[2])
            for match in matches
        ]
        return sorted(releases, key=lambda release: release.number, reverse=True)


def _claim_path(number: int) -> str:
    return f"{_CLAIMS_DIR}/{number:08d}"
