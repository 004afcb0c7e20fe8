"""Commit log that makes completed Spark writes visible to readers."""

import json
from typing import Any

from pyspark.sql import SparkSession

from tallyhall.sources import files


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. Nothing was changed, and the job is safe to retry."""


class CommitLog:
    """A folder of versioned JSON entries, where the latest entry is the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = files.join(folder, "commits")
        self._last_seen = 0

    def latest(self) -> tuple[int, dict[str, Any] | None]:
        """Return the latest ``(version, entry)``, or ``(0, None)`` before the first commit.

        The folder is listed only until a commit is found. Later calls probe for newer versions.
        """
        if not self._last_seen:
            file_name = files.find_last_match(
                self._spark, files.join(self._folder, "*.json")
            )
            if file_name is None:
                return 0, None
            self._last_seen = int(file_name.removesuffix(".json"))
        while files.exists(self._spark, self._path(self._last_seen + 1)):
            self._last_seen += 1
        text = files.read_text(self._spark, self._path(self._last_seen))
        return self._last_seen, json.loads(text)

    def add(self, entry: dict[str, Any], after: int) -> None:
        """Commit an entry, failing if version ``after`` is no longer the latest."""
        path = self._path(after + 1)
        try:
            files.write_text_atomic(self._spark, path, json.dumps(entry))
        except FileExistsError as error:
            raise ConcurrentCommitError(path) from error

    def _path(self, version: int) -> str:
        return files.join(self._folder, f"{version:012d}.json")
