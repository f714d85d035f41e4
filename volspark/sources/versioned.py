"""Versioned Parquet tables backed by immutable files.

Each update is written to a new directory and is committed only once its numbered manifest exists.
An interrupted run therefore leaves the previous version readable and is safe to retry. A single
writer is assumed. This module never deletes data; ``superseded`` lists what is safe to delete.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from volspark.functions.expressions import comma_separated
from volspark.runtime import checkpoint, create_small_dataframe
from volspark.sources.storage import count_numbered_paths, read_text, write_text


class _Manifest(NamedTuple):
    """Version metadata: data directory, last committed micro-batch ID and per-day version index.

    ``days`` maps each epoch day to its first version, latest version and latest version's directory.
    """

    folder: str | None
    batch: int
    days: dict[int, list]


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as numbered versions under ``path``.

    If ``day_of`` names a date or timestamp column, each version stores only the affected days, so
    update cost scales with those days rather than with table size or version history.
    """

    spark: SparkSession
    path: str
    schema: str
    day_of: str | None = None

    def version_count(self) -> int:
        """Return the number of committed versions."""
        return count_numbered_paths(self.spark, self._manifest_path)

    def commit(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        days: Collection[int] | None = None,
    ) -> None:
        """Write ``rows`` as the next version, unless micro-batch ``batch_id`` is already committed.

        The rows are evaluated once. Passing their ``days`` avoids scanning the output to find them.
        """
        version = self.version_count()
        previous_manifest = self._manifest(version - 1)
        if batch_id is not None and batch_id <= previous_manifest.batch:
            return
        folder = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        day_index = dict(previous_manifest.days)
        if self.day_of:
            with_metadata = rows.selectExpr("*", self._day, f"{version} AS _version")
            rows = with_metadata.hint("rebalance", "_day").sortWithinPartitions("_day")
        rows.write.parquet(f"{self.path}/{folder}")
        if self.day_of:
            for day in self.days_in(self._read([folder])) if days is None else days:
                day_index[day] = [day_index.get(day, [version])[0], version, folder]
        manifest = _Manifest(
            folder, previous_manifest.batch if batch_id is None else batch_id, day_index
        )
        write_text(
            self.spark, self._manifest_path(version), json.dumps(manifest._asdict())
        )

    def current(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the latest snapshot of a table whose versions are full or per-day overwrites."""
        latest_manifest = self._manifest(self.version_count() - 1)
        if not self.day_of:
            return self._read({latest_manifest.folder} - {None})
        day_index = {
            day: entry
            for day, entry in latest_manifest.days.items()
            if days is None or day in days
        }
        current_keys = comma_separated(
            f"{(version << 32) + day}L" for day, (_, version, _) in day_index.items()
        )
        is_current = f"{_build_day_filter(day_index)} AND shiftleft(bigint(_version), 32) + _day IN ({current_keys})"
        return self._read({folder for *_, folder in day_index.values()}, is_current)

    def appended(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the rows from all versions of an append-only table."""
        count = self.version_count()
        if days is None:
            return self._read(
                [self._manifest(version).folder for version in range(count)]
            )
        version_ranges = [
            entry
            for day, entry in self._manifest(count - 1).days.items()
            if day in days
        ]
        versions = {
            version
            for first, last, _ in version_ranges
            for version in range(first, last + 1)
        }
        return self._read(
            [self._manifest(version).folder for version in versions],
            _build_day_filter(days),
        )

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Union ``updates`` with the stored rows for the same days, apply ``combine`` and commit."""
        updates = checkpoint(updates)
        days = self.days_in(updates) if self.day_of else None
        self.commit(combine(self.current(days).unionByName(updates)), batch_id, days)

    def superseded(self) -> list[str]:
        """List the version directories that ``current`` no longer reads."""
        count = self.version_count()
        latest_day_versions = {
            last for _, last, _ in self._manifest(count - 1).days.values()
        }
        active_versions = latest_day_versions if self.day_of else {count - 1}
        superseded_versions = (
            version for version in range(count) if version not in active_versions
        )
        return [
            f"{self.path}/{self._manifest(version).folder}"
            for version in superseded_versions
        ]

    def days_in(self, rows: DataFrame) -> set[int]:
        """Return the distinct dates in ``rows`` as days since the Unix epoch."""
        return {day for (day,) in rows.selectExpr(self._day).distinct().collect()}

    @property
    def _day(self) -> str:
        return f"unix_date(date({self.day_of})) AS _day"

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:08d}.json"

    def _manifest(self, version: int) -> _Manifest:
        if version < 0:
            return _Manifest(None, -1, {})
        manifest = _Manifest(
            **json.loads(read_text(self.spark, self._manifest_path(version)))
        )
        return manifest._replace(
            days={int(day): entry for day, entry in manifest.days.items()}
        )

    def _read(self, folders: Collection[str], condition: str = "true") -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, _day int, _version int")
        rows = reader.parquet(*(f"{self.path}/{folder}" for folder in sorted(folders)))
        return rows.where(condition).drop("_day", "_version")


def _build_day_filter(days: Collection[int]) -> str:
    """Build a pushdown predicate that lets Parquet skip row groups for other days."""
    return f"_day IN ({comma_separated(map(str, days))})"
