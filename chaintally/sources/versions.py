"""Atomic writes: data is written to a new folder, then committed with an empty marker file.

An interrupted job leaves an uncommitted folder, which readers ignore and a restart skips. Nothing
is renamed or deleted, so commits are also atomic on object stores and readers get snapshot
isolation. Each root folder supports only one writer at a time.
"""

from __future__ import annotations

import re
import time
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import lru_cache

from pyspark.sql import SparkSession

from chaintally.errors import InputError
from chaintally.sources import files

# Commit markers per log page. Pagination bounds listing and memory costs for long-running streams.
PAGE_MARKERS = 256

_MAX_CACHED_PAGES = 128
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_FOLDER_PATTERN = re.compile(r"version=\d+")
_MARKER_PATTERN = re.compile(rf"(\d+)\.(full|part|from\d+)\.({_LABEL_PATTERN.pattern})")


@dataclass(frozen=True, order=True)
class Version:
    """A committed write that supersedes all versions in the range ``[first, number)``."""

    number: int
    first: int
    label: str
    path: str


def _parse_version(root: str, number: int, kind: str, label: str) -> Version:
    first = int({"full": 0, "part": number}.get(kind, kind.removeprefix("from")))
    return Version(number, first, label, f"{root}/version={number}")


def select_versions_to_compact(
    versions: list[Version], threshold: int
) -> list[Version]:
    """Return the newer versions to compact, or none if there are fewer than ``threshold``.

    The selection starts at the oldest version that contains no more writes than all later versions
    combined. A row is thus rewritten only when its version at least doubles, which keeps write
    amplification logarithmic.
    """
    if len(versions) < threshold:
        return []
    latest_number = versions[-1].number
    eligibility = (v.number - v.first < latest_number - v.number for v in versions)
    return versions[
        next((i for i, is_eligible in enumerate(eligibility) if is_eligible), -2) :
    ]


class CommitLog(Sequence[Version]):
    """A paginated log of a folder's commits, oldest first.

    The first page is ``_commits/`` itself, and later ones are ``_commits/page=<n>/``. For later
    pages, ``_commits/labels/<label>/`` maps a label to its page. Only the last page is mutable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._full_page = lru_cache(_MAX_CACHED_PAGES)(self._listed)
        self._first = self._listed(0)
        self._last_page = self._find_last_page()
        self._last = self._listed(self._last_page) if self._last_page else self._first

    def _folder(self, page: int) -> str:
        return f"{self._root}/_commits" + (f"/page={page}" if page else "")

    def _pages_with(self, label: str) -> str:
        return f"{self._root}/_commits/labels/{label}"

    def _listed(self, page: int) -> list[Version]:
        matches = map(
            _MARKER_PATTERN.fullmatch, files.names_in(self._spark, self._folder(page))
        )
        return sorted(
            _parse_version(self._root, int(m[1]), m[2], m[3]) for m in matches if m
        )

    def _find_last_page(self) -> int:
        def is_missing(page: int) -> bool:
            return not files.exists(self._spark, self._folder(page))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _page(self, page: int) -> list[Version]:
        return self._last if page == self._last_page else self._full_page(page)

    def __len__(self) -> int:
        later_count = (
            (self._last_page - 1) * PAGE_MARKERS + len(self._last)
            if self._last_page
            else 0
        )
        return len(self._first) + later_count

    def _place(self, index: int) -> tuple[int, int]:
        index = range(len(self))[index]
        if index < len(self._first):
            return 0, index
        return divmod(index - len(self._first) + PAGE_MARKERS, PAGE_MARKERS)

    def __getitem__(self, index: int) -> Version:
        page, offset = self._place(index)
        return (self._page(page) if page else self._first)[offset]

    def finished_at(self, index: int) -> float:
        """Return a commit marker's modification time in epoch seconds, per the storage clock."""
        folder = self._folder(self._place(index)[0])
        prefix = f"{self[index].number}."
        name = next(
            name
            for name in files.names_in(self._spark, folder)
            if name.startswith(prefix)
        )
        return files.get_size_and_mtime(self._spark, f"{folder}/{name}")[1] / 1000

    def labelled(self, label: str) -> Iterator[Version]:
        """Yield the versions committed under ``label``, oldest first."""
        yield from (version for version in self._first if version.label == label)
        if self._last_page and _LABEL_PATTERN.fullmatch(label):
            pages = map(int, files.names_in(self._spark, self._pages_with(label)))
            for page in sorted(page for page in pages if page <= self._last_page):
                yield from (
                    version for version in self._page(page) if version.label == label
                )

    def add(self, version: Version, kind: str) -> None:
        """Commit a version. The marker is written last, so an earlier failure has no effect."""
        page = self._last_page + (len(self._last) >= PAGE_MARKERS)
        if page:
            files.create_folder(
                self._spark, f"{self._pages_with(version.label)}/{page}"
            )
        marker_path = f"{self._folder(page)}/{version.number}.{kind}.{version.label}"
        files.create_marker(self._spark, marker_path)
        if page > self._last_page:
            self._last_page, self._last = page, []
        self._last.append(version)


class VersionedFolder:
    """A folder with data in ``<root>/version=<n>/`` and commit markers in ``<root>/_commits/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.committed = CommitLog(spark, root)

    def find(self, label: str | None) -> Version | None:
        """Return the version committed under ``label``, if any, so restarts can skip that step."""
        return next(self.committed.labelled(label), None) if label else None

    def current(self, before: Version | None = None) -> list[Version]:
        """Return the versions active now, or just prior to ``before``, oldest first."""
        active_versions = []
        end = (
            len(self.committed)
            if before is None
            else bisect_left(self.committed, before)
        )
        while end:
            active_versions.append(version := self.committed[end - 1])
            # Version numbers strictly increase, which bounds the search for superseded versions.
            lower_bound = max(end - 1 - (version.number - version.first), 0)
            end = bisect_left(
                self.committed,
                version.first,
                lower_bound,
                end - 1,
                key=lambda v: v.number,
            )
        return active_versions[::-1]

    def is_outdated(self) -> bool:
        """Return whether another job has committed since this folder was opened."""
        return len(CommitLog(self.spark, self.root)) != len(self.committed)

    def _horizon(self) -> int:
        return max(
            map(int, files.names_in(self.spark, f"{self.root}/_commits/horizon")),
            default=0,
        )

    def _retained(self, horizon: int) -> set[int]:
        """Return the version numbers active at the horizon. Later reads need no other old ones."""
        next_index = bisect_right(
            self.committed, horizon, key=lambda version: version.number
        )
        next_version = (
            self.committed[next_index] if next_index < len(self.committed) else None
        )
        return {version.number for version in self.current(next_version)}

    def expire(self, retention: timedelta) -> None:
        """Expire versions that have been superseded for at least the ``retention`` period.

        The latest commit at least that old is atomically recorded as the retention *horizon*. All
        versions superseded at or before the horizon are expired. Their folders are not deleted.
        """
        cutoff_time = time.time() - retention.total_seconds()
        commit_indices = range(len(self.committed))
        cutoff_index = bisect_right(
            commit_indices, cutoff_time, key=self.committed.finished_at
        )
        if (
            cutoff_index
            and (horizon := self.committed[cutoff_index - 1].number) > self._horizon()
        ):
            files.create_folder(self.spark, f"{self.root}/_commits/horizon/{horizon}")

    def expired_folders(self) -> dict[int, str]:
        """Return the expired and uncommitted folders below the horizon, by version number."""
        horizon = self._horizon()
        names = files.names_in(self.spark, self.root)
        stored = {
            int(name.removeprefix("version="))
            for name in names
            if _FOLDER_PATTERN.fullmatch(name)
        }
        expired = {number for number in stored if number < horizon} - self._retained(
            horizon
        )
        return {number: f"{self.root}/version={number}" for number in expired}

    def require_retained(self, versions: Sequence[Version]) -> None:
        """Raise ``InputError`` if any of ``versions`` has expired or is missing from storage."""
        horizon = self._horizon()
        older = {version.number for version in versions if version.number < horizon}
        # Reload the commit log, as the horizon may be past the commits seen when it was opened.
        if older and (
            expired := older - VersionedFolder(self.spark, self.root)._retained(horizon)
        ):
            raise InputError(f"version {min(expired)} of {self.root} has expired")
        for version in versions:
            if not files.exists(self.spark, version.path):
                raise InputError(f"{version.path} is still in use, but is gone")

    @contextmanager
    def commit(
        self, label: str, *, full: bool = False, replacing_from: Version | None = None
    ) -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block exits without error.

        With ``full``, it supersedes all earlier versions. With ``replacing_from``, it supersedes
        that version and all later ones. Otherwise it is appended.
        """
        if not _LABEL_PATTERN.fullmatch(label):
            raise InputError(
                f"label {label!r} may hold only letters, digits, '_' and '-'"
            )
        kind = (
            "full"
            if full
            else f"from{replacing_from.first}" if replacing_from else "part"
        )
        number = self.committed[-1].number + 1 if self.committed else 1
        version = _parse_version(self.root, number, kind, label)
        while files.exists(self.spark, version.path):
            version = _parse_version(self.root, version.number + 1, kind, label)
        yield version
        self.committed.add(version, kind)
