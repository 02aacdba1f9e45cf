"""Tests for atomic commits and exactly-once batch writes to stored tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from swayrank.sources.filesystem import SharedPath
from swayrank.sources.versions import VersionedFolder
from tests.support import timestamp_at

SCHEMA = "key long, value long"


def test_version_cannot_be_committed_twice(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileExistsError), versions.commit(writer="slow"):
        with versions.commit(writer="quick"):
            pass
    assert versions.current().notes == {"writer": "quick"}


def create_range_df(spark, *bounds):
    return spark.range(*bounds).selectExpr("id AS key", "id AS value")


def corrupt_other_partitions(folder: Path, predicate) -> int:
    """Deliberately corrupt bucket files with no row matching ``predicate`` so reading them fails."""
    unmatched_files = [
        file
        for file in folder.glob("*/merged/*/*/*.parquet")
        if not any(map(predicate, pq.ParquetFile(file).read().to_pylist()))
    ]
    for file in unmatched_files:
        file.write_text("spoiled")
    return len(unmatched_files)


def test_latest_version_lookup_does_not_list_all_commits(spark, tmp_path, monkeypatch):
    versions = VersionedFolder(spark, str(tmp_path))
    version_numbers = range(0, 20_000, 70)
    for number in version_numbers:
        with versions.commit(number):
            pass
    assert [version.number for version in versions.newest_first(10_150)] == [
        *version_numbers[144::-1]
    ]

    listed_entries = []
    original_children = SharedPath.children

    def spy_children(path, pattern):
        listed_entries.extend(original_children(path))
        return original_children(path, pattern)

    monkeypatch.setattr(SharedPath, "children", spy_children)
    assert versions.latest().number == version_numbers[-1]
    assert len(listed_entries) < 110
