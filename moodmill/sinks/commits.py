"""Outputs stored as versioned commit directories, so a crashed writer never corrupts existing data.

A subdirectory is committed once it contains a `_SUCCESS` marker. Each commit either adds one version or compacts
and replaces a range of versions. Concurrent writers to the same output are not supported.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from moodmill.storage import SUCCESS_MARKER, FileSystemClient, WorkFolder

# Commit directories are named FIRST-LAST-NONCE after the version range they contain.
_VERSION_DIGITS = 8


class CommitLog:
    """Tracks the commits in one directory.

    The directory is listed once. After that, a writer caches the live commits and only checks that no other writer
    has claimed the next version, so the cost of a commit does not grow with the history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = FileSystemClient(spark, folder)
        self._written: dict[str, WorkFolder] = {}
        self._known: list[str] | None = None

    def live(self) -> list[str]:
        """Return the commit directories that make up the current output, oldest first."""
        if self._known is not None and self._files.exists(
            self._claim(_next_version(self._known))
        ):
            self._known = None
        return (
            _select_live_commits(self._complete())
            if self._known is None
            else list(self._known)
        )

    def superseded(self) -> list[str]:
        """Return the commit directories replaced by compaction. Readers no longer open them."""
        return sorted(set(self._complete()).difference(self.live()))

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        return _next_version(self.live())

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new directory for the next commit, or for `version`. It is removed if the block raises."""
        live_commits = self.live()
        commit_version = _next_version(live_commits) if version is None else version
        if not self._files.exists(self._claim(commit_version)):
            self._files.create(self._claim(commit_version))
        with self._new_commit(
            commit_version, commit_version, live_commits
        ) as commit_dir:
            yield commit_dir

    @contextmanager
    def folding(self, commits: list[str]) -> Iterator[str]:
        """Yield a new directory for a compacted commit that replaces a contiguous range of live commits.

        The replaced commits are retained until the next compaction so that in-flight reads can finish. Even then,
        only directories written by this instance are removed.
        """
        live_commits = self.live()
        for path in self._written.keys() - live_commits:
            self._written.pop(path).remove()
        with self._new_commit(
            _parse_version_range(commits[0])[0],
            _parse_version_range(commits[-1])[1],
            live_commits,
        ) as commit_dir:
            yield commit_dir

    @contextmanager
    def _new_commit(
        self, first: int, last: int, live_commits: list[str]
    ) -> Iterator[str]:
        target = WorkFolder(
            self._spark,
            f"{first:0{_VERSION_DIGITS}d}-{last:0{_VERSION_DIGITS}d}",
            parent=self._folder,
        )
        path = self._files.absolute(target.path)
        try:
            yield path
        except Exception:
            target.remove()
            raise
        self._written[path] = target
        self._known = _select_live_commits([*live_commits, path])

    def _claim(self, version: int) -> str:
        return f"{self._folder}/_claims/_{version}"

    def _complete(self) -> list[str]:
        version_glob = "[0-9]" * _VERSION_DIGITS
        markers = self._files.glob(
            self._folder, f"{version_glob}-{version_glob}-*/{SUCCESS_MARKER}"
        )
        return [marker.rpartition("/")[0] for marker in markers]


def _parse_version_range(path: str) -> tuple[int, int]:
    first, last, _ = path.rpartition("/")[2].split("-", 2)
    return int(first), int(last)


def _next_version(live_commits: list[str]) -> int:
    return _parse_version_range(live_commits[-1])[1] + 1 if live_commits else 0


def _select_live_commits(paths: Iterable[str]) -> list[str]:
    """Select non-overlapping commits, working back from the latest version and preferring the widest range."""
    live_commits, min_covered_version = [], math.inf
    for path in sorted(paths, key=lambda path: (-_parse_version_range(path)[1], path)):
        first, last = _parse_version_range(path)
        if last < min_covered_version:
            live_commits.append(path)
            min_covered_version = first
    return live_commits[::-1]
