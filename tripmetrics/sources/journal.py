"""A durable log of job progress, stored as sequentially numbered JSON files."""

from __future__ import annotations

import bisect
import json
from typing import Any

from pyspark.sql import SparkSession

from tripmetrics.sources import files


class ConcurrentRunError(RuntimeError):
    """Raised when another run is writing to the same output."""


class Journal:
    """An append-only log of state snapshots with optimistic concurrency control.

    Entries are immutable. If two writers start from the same entry, only one can commit the next,
    provided that the file system renames atomically and without overwriting, as HDFS does.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.entries = self._count_entries()
        self.state: dict[str, Any] = {}
        if self.entries:
            self.state = json.loads(
                files.read_text(spark, self._path(self.entries - 1))
            )

    def record(self, **changes: Any) -> None:
        """Merge ``changes`` into the current state and commit it as the next entry."""
        state = {**self.state, **changes}
        try:
            files.create_text_atomically(
                self._spark, self._path(self.entries), json.dumps(state)
            )
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"another run has written to {self._folder}"
            ) from error
        self.state = state
        self.entries += 1

    def _path(self, index: int) -> str:
        return files.join(self._folder, f"{index:010d}.json")

    def _count_entries(self) -> int:
        """Count entries by exponential search, as long-running streams leave too many to list."""

        def is_unused(index: int) -> bool:
            return not files.exists(self._spark, self._path(index))

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect.bisect_left(range(upper_bound), True, key=is_unused)
