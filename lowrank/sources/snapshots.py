"""Versioned Parquet tables that can be updated safely without a table format.

Each update writes a new version directory alongside the existing ones. A version is committed once
Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves the table unchanged and nothing
relies on directory renames. Concurrent writers are not supported.
"""

from __future__ import annotations

import posixpath
from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lowrank.operators.ranking import latest_per_key
from lowrank.sources import storage

# Maximum number of change directories to merge on read.
MAX_PENDING_CHANGES = 32


class SnapshotTable:
    """A table where each update writes a full snapshot.

    Retains the last ``keep`` snapshots written by this instance for in-flight readers. Data written
    by earlier runs is never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int = 3):
        if keep < 2:
            raise ValueError(
                "keep at least two snapshots, for readers of the previous one"
            )
        self._spark = spark
        self._folder = folder
        self._keep = keep
        self._generations: deque[list[storage.OwnedPath]] = deque([[]])

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if the table has never been written."""
        return max(map(_number, self._complete("*")), default=-1)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version. If ``schema`` is given, a table that has never been written reads as empty."""
        return self._scan(self._complete("snapshot")[-1:], schema)

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table contents with ``df``. ``version`` defaults to the next version number."""
        self._generations.append([self._add(df, "snapshot", version)])
        if len(self._generations) > self._keep:
            for expired_path in self._generations.popleft():
                expired_path.remove()

    def _complete(self, commit_type: str) -> list[str]:
        return list(
            map(
                posixpath.dirname,
                storage.glob(
                    self._spark, self._folder, f"[0-9]*-{commit_type}-*/_SUCCESS"
                ),
            )
        )

    def _scan(self, paths: list[str], schema: StructType | str | None) -> DataFrame:
        if not paths and schema is None:
            raise FileNotFoundError(f"{self._folder} holds no complete snapshot")
        return (
            self._spark.read.schema(schema) if schema else self._spark.read
        ).parquet(*paths)

    def _add(
        self, df: DataFrame, commit_type: str, version: int | None = None
    ) -> storage.OwnedPath:
        new_version = self.version + 1 if version is None else version
        target = storage.OwnedPath(
            self._spark, f"{self._folder}/{new_version:012d}-{commit_type}"
        )
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(target.path)
        return target


class MergedTable(SnapshotTable):
    """A merge-on-read table that combines all batches with ``merge``, which must not depend on how they are grouped.

    An update writes only its own batch, and readers merge these changes with the snapshot. Changes
    are compacted into a new snapshot once they reach the size of the current one, so the amortized
    cost of an update is proportional to the batch size rather than the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Callable[[DataFrame], DataFrame],
        keep: int = 3,
    ):
        super().__init__(spark, folder, keep)
        self._merge = merge

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        snapshot_dirs, change_dirs = self._current()
        df = self._scan(snapshot_dirs + change_dirs, schema)
        return self._merge(df) if change_dirs else df

    def upsert(self, updates: DataFrame, version: int | None = None) -> None:
        """Merge ``updates`` into the table. ``version`` defaults to the next version number."""
        snapshot_dirs, change_dirs = self._current()
        size_limit_reached = storage.size(self._spark, change_dirs) >= storage.size(
            self._spark, snapshot_dirs
        )
        if len(change_dirs) < MAX_PENDING_CHANGES and not size_limit_reached:
            self._generations[-1].append(
                self._add(self._merge(updates), "changes", version)
            )
        else:
            self.write(
                self._merge(
                    self._scan(snapshot_dirs + change_dirs, updates.schema).unionByName(
                        updates
                    )
                ),
                version,
            )

    def _current(self) -> tuple[list[str], list[str]]:
        snapshot_dirs = self._complete("snapshot")[-1:]
        snapshot_version = max(map(_number, snapshot_dirs), default=-1)
        return snapshot_dirs, [
            path
            for path in self._complete("changes")
            if _number(path) > snapshot_version
        ]


class KeyedTable(MergedTable):
    """A table that keeps the latest row per key by ``newest_by``, even with out-of-order or duplicate updates."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        newest_by: Sequence[str],
        keep: int = 3,
    ):
        self.keys = list(keys)
        self.newest_by = list(newest_by)
        super().__init__(
            spark,
            folder,
            lambda df: latest_per_key(df, self.keys, self.newest_by),
            keep,
        )


def _number(folder: str) -> int:
    return int(posixpath.basename(folder).partition("-")[0])
