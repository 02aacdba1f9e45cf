"""Versioned output with atomic commits.

Every write goes to a new subdirectory and becomes visible once a small commit file references it::

    ranks/_commits/00/00/00/02.json
    ranks/00000002-5f0c9a1e/...

An interrupted write leaves an uncommitted subdirectory, and readers continue to see the previous
version. Nothing is overwritten or deleted. Concurrent writers to one directory are not supported.

Commit files are nested by pairs of version digits, so finding the latest takes four small
directory listings regardless of the length of the history.
"""

import json
import textwrap
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from swayrank.sources.filesystem import SharedPath

_MAX_VERSIONS = 100**4


@dataclass(frozen=True)
class Version:
    """A committed write: its version number, data directory and writer-supplied metadata."""

    number: int
    folder: str
    notes: dict[str, Any]


class VersionedFolder:
    """A directory of numbered versions in which only committed versions are visible to readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")

    def newest_first(self, before: int | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first, optionally only those below ``before``."""
        for version in self._numbers(_MAX_VERSIONS if before is None else before):
            commit = json.loads(self._commit_file(version).read_text())
            yield Version(version, f"{self.path}/{commit['folder']}", commit["notes"])

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been published to {self.path}")
        return latest

    def next_number(self) -> int:
        return next(self._numbers(_MAX_VERSIONS), -1) + 1

    @contextmanager
    def commit(self, version: int | None = None, **notes: Any) -> Iterator[str]:
        """Yield a new output directory and commit it if the block succeeds.

        ``notes`` is serialized on exit, so it reflects mutations made inside the block.
        """
        version = self.next_number() if version is None else version
        if not 0 <= version < _MAX_VERSIONS:
            raise ValueError(
                f"a version's number must lie below {_MAX_VERSIONS}, not {version}"
            )
        dir_name = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{dir_name}"
        self._commit_file(version).create_text(
            json.dumps({"folder": dir_name, "notes": notes})
        )

    def _numbers(self, before: int, prefix: tuple[str, ...] = ()) -> Iterator[int]:
        """Yield committed version numbers in descending order, listing directories lazily."""
        for name in reversed(
            self._among_commits("/".join(prefix)).children("[0-9][0-9]{,.json}")
        ):
            path = (*prefix, name.removesuffix(".json"))
            min_version = int("".join(path).ljust(8, "0"))
            if min_version < before:
                yield from (
                    [min_version]
                    if name.endswith(".json")
                    else self._numbers(before, path)
                )

    def _commit_file(self, version: int) -> SharedPath:
        return self._among_commits(
            "/".join(textwrap.wrap(f"{version:08d}", 2)) + ".json"
        )

    def _among_commits(self, relative_path: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.path}/_commits/{relative_path}")
