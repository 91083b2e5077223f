"""Atomic, versioned writes on any file system.

Each write goes to a new numbered subdirectory and becomes visible only once its commit marker
exists. An interrupted write therefore leaves the previous version current, and nothing is ever
renamed, overwritten or deleted. Assumes a single writer per directory at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from bidwright.sources import files

COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME = re.compile(r"v([0-9]{10})-(.+)")


@dataclass(frozen=True)
class Version:
    """Metadata for one write: its sequence number, writer-assigned label and path."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """A directory containing successive versions of one output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @contextmanager
    def new_version(self, label: str = "full") -> Iterator[str]:
        """Yield an unused path to write to, and commit it if the block exits without error."""
        number = 1 + max((version.number for version in self._begun()), default=0)
        path = f"{self.path}/v{number:010d}-{label}"
        yield path
        files.write_text(self.spark, f"{path}/{COMMIT_MARKER}")

    def committed(self, label: str | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first, optionally filtered by ``label``."""
        for version in reversed(self._begun()):
            label_matches = label in (None, version.label)
            if label_matches and files.exists(
                self.spark, f"{version.path}/{COMMIT_MARKER}"
            ):
                yield version

    def latest(self) -> Version:
        """Return the latest committed version."""
        version = next(self.committed(), None)
        if version is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return version

    def superseded(self) -> list[str]:
        """Return version paths older than the latest commit so that the caller can expire them."""
        current = self.latest()
        return [
            version.path for version in self._begun() if version.number < current.number
        ]

    def _begun(self) -> list[Version]:
        matches = map(_VERSION_NAME.fullmatch, files.list_names(self.spark, self.path))
        return [Version(int(m[1]), m[2], f"{self.path}/{m[0]}") for m in matches if m]
