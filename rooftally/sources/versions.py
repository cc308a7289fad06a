"""Versioned job outputs, stored as numbered, immutable directories.

A job writes `<output>/v000007` and then a commit file inside it. Readers use the highest committed
version. A rerun therefore replaces the previous output atomically, an interrupted run leaves the
previous output current, and no data under an output location is ever overwritten or deleted.
`_LATEST` records where to start searching, so resolving a version needs no directory listing.
"""

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename, join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rooftally.sources.files import Folder

_VERSION_PATTERN = re.compile("v[0-9]{6,}")
_COMMIT_NOTE, _POINTER = "_COMMIT.json", "_LATEST"


def _format_version_name(number: int) -> str:
    return f"v{number:06d}"


@dataclass(frozen=True)
class Version:
    """A version's directory (`path`) and commit metadata (`notes`)."""

    path: str
    notes: dict

    @property
    def number(self) -> int:
        return int(basename(self.path)[1:])

    @property
    def parts(self) -> list[str]:
        """Relative data paths, expanded from [first version, last version, subdir] entries."""
        ranges = self.notes.get("parts", [[self.number, self.number]])
        return [
            join(_format_version_name(n), *subdir)
            for first, last, *subdir in ranges
            for n in range(first, last + 1)
        ]


class VersionStore:
    """Manages the versions of one output. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._folder = Folder(spark, location)

    def numbers(self) -> list[int]:
        """Return all version numbers, committed or not, in ascending order."""
        names = filter(_VERSION_PATTERN.fullmatch, self._folder.names("v[0-9]*"))
        return sorted(int(name[1:]) for name in names)

    def newest(self) -> int:
        """Return the highest version number, committed or not, or 0 if there are no versions."""
        pointer = self._folder.read_hint(_POINTER)
        if not pointer.isdigit():
            return max(self.numbers(), default=0)
        number = int(pointer)
        while self._folder.has(_format_version_name(number + 1)):
            number += 1
        return number

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for name in map(_format_version_name, range(self.newest(), 0, -1)):
            commit_file = join(name, _COMMIT_NOTE)
            if self._folder.has(commit_file):
                return Version(
                    join(self.location, name),
                    json.loads(self._folder.read_text(commit_file)),
                )
        return None

    def current(self) -> Version:
        """Return the latest committed version. Raises `FileNotFoundError` if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"There is no finished output at {self.location}")
        return latest

    @contextmanager
    def draft(self, notes: Mapping | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        name = _format_version_name(self.newest() + 1)
        version = Version(join(self.location, name), dict(notes or {}))
        yield version
        commit_json = json.dumps(version.notes, ensure_ascii=False, indent=1)
        self._folder.write_text(join(name, _COMMIT_NOTE), commit_json)
        self._folder.write_hint(_POINTER, str(version.number))


class VersionedTable(VersionStore):
    """A Parquet table in which each version either replaces or appends to the existing rows."""

    def notes(self) -> dict:
        latest = self.latest()
        return latest.notes if latest else {}

    def read(self) -> DataFrame:
        """Read the current version, applying its `where` filter and `view` projection, if set."""
        version = self.current()
        df = self.stored_rows(version).filter(version.notes.get("where", "TRUE"))
        return df.selectExpr(*version.notes.get("view", ["*"]))

    def stored_rows(self, version: Version) -> DataFrame:
        paths = [join(self.location, part) for part in version.parts]
        return self.spark.read.schema(
            StructType.fromJson(version.notes["schema"])
        ).parquet(*paths)

    def replace(self, rows: DataFrame, notes: Mapping | None = None) -> None:
        self._write(rows, [], notes)

    def append(self, rows: DataFrame, notes: Mapping | None = None) -> None:
        self._write(rows, self.notes().get("parts", []), notes)

    def _write(self, rows: DataFrame, parts: list[list], notes: Mapping | None) -> None:
        with self.draft(notes) as version:
            rows.write.parquet(version.path)
            number = version.number
            range_start = (
                parts.pop()[0] if parts and parts[-1][1:] == [number - 1] else number
            )
            version.notes.update(
                parts=[*parts, [range_start, number]], schema=rows.schema.jsonValue()
            )


def current_paths(spark: SparkSession, location: str) -> list[str]:
    """Return the current version's data directories, or the location itself if unversioned."""
    store = VersionStore(spark, location)
    if not store.newest():
        return [location]
    return [join(location, part) for part in store.current().parts]


def superseded_paths(spark: SparkSession, location: str) -> list[str]:
    """Return older, unreferenced version directories for a retention job to expire."""
    store = VersionStore(spark, location)
    latest = store.latest()
    if latest is None:
        return []
    referenced_names = {part.partition("/")[0] for part in latest.parts}
    older_names = (
        _format_version_name(number)
        for number in store.numbers()
        if number < latest.number
    )
    return [
        join(location, name) for name in older_names if name not in referenced_names
    ]
