"""Write-once Parquet folders, numbered by table version or by batch."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from tillhouse.storage import files

COMMIT_MARKER_PATTERN = re.compile(
    r"(?P<folder>(?P<number>\d{10})-[0-9a-f]{8})\.(?P<label>.*)done"
)


class VersionedFolders:
    """Tracks committed writes under a root folder. Supports only one writer at a time.

    Each attempt writes to a new folder and is committed by a sibling marker file, so one listing finds all commits.
    Nothing is overwritten, so an interrupted write never loses data or exposes partial output.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self._spark = spark
        markers = list(
            filter(
                None,
                map(COMMIT_MARKER_PATTERN.fullmatch, files.list_folder(spark, root)),
            )
        )
        self.finished = {
            int(marker["number"]): f"{root}/{marker['folder']}" for marker in markers
        }
        self.labels = {int(marker["number"]): marker["label"] for marker in markers}

    @property
    def next_number(self) -> int:
        """The number following the highest committed version, or 0 if there is none."""
        return max(self.finished, default=-1) + 1

    def write(self, version: int, write_fn: Callable[[str], str | None]) -> str:
        """Write `version` with `write_fn`, unless it is already committed, and return its folder.

        `write_fn` receives the new folder's path and may return a label for the commit marker.
        """
        if version not in self.finished:
            folder = f"{self.root}/{version:010d}-{uuid.uuid4().hex[:8]}"
            label = write_fn(folder) or ""
            files.write_record(self._spark, f"{folder}.{label}done", {})
            self.finished[version], self.labels[version] = folder, label
        return self.finished[version]
