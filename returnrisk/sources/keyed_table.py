"""Versioned Parquet tables with idempotent writes that stay readable while being written."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnrisk.sources import editions
from returnrisk.sources.files import write_table
from returnrisk.sources.schemas import InputError


class VersionLog:
    """A directory with one ``version=N`` partition per write.

    Each version resolves to its latest committed write. Interrupted writes are therefore never
    visible and can be retried without duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _paths(self) -> dict[int, str]:
        latest_paths = editions.newest(self.spark, f"{self.folder}/version=*")
        return {
            int(name.removeprefix("version=")): path
            for name, path in latest_paths.items()
        }

    @property
    def all_writes(self) -> str:
        """The glob pattern for reading the log as a stream. It also matches retried writes."""
        return f"{self.folder}/version=*/{editions.SNAPSHOT_GLOB}"

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(
            version for version in self._paths() if before is None or version < before
        )

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` and return the written rows."""
        path = write_table(df, self.folder, f"version={version}")
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions (all by default), including a ``version`` column."""
        paths = self._paths()
        selected_paths = [
            paths[version] for version in (paths if versions is None else versions)
        ]
        if not selected_paths:
            raise InputError(f"Nothing has been written to {self.folder} yet")
        return self.spark.read.option("basePath", self.folder).parquet(*selected_paths)


class KeyedTable:
    """A merge-on-read table with one row per key. Supports one writer at a time.

    An upsert writes only the changed rows, so its cost does not grow with the table. Reads merge
    the changes with the latest snapshot; ``compact`` writes the merged result as a new snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]):
        self.key = list(key)
        self._snapshots = VersionLog(spark, f"{folder}/snapshots")
        self.changes = VersionLog(spark, f"{folder}/changes")

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(
            self._snapshots.versions(before) + self.changes.versions(before),
            default=None,
        )

    def _next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's contents with ``df``."""
        self._snapshots.write(df, self._next_version())

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the written rows.

        Streams pass their batch ID as ``version``, which makes batch replays idempotent.
        """
        return self.changes.write(
            df, self._next_version() if version is None else version
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before version ``before`` was written."""
        latest_snapshot = self._snapshots.versions(before)[-1:]
        pending_versions = [
            v
            for v in self.changes.versions(before)
            if not latest_snapshot or v > latest_snapshot[0]
        ]
        if not pending_versions:
            return self._snapshots.read(latest_snapshot).drop("version")
        changes_df = self.changes.read(pending_versions)
        if len(pending_versions) > 1:
            latest_first = Window.partitionBy(*self.key).orderBy(F.desc("version"))
            changes_df = changes_df.withColumn(
                "age", F.row_number().over(latest_first)
            ).filter("age = 1")
        changes_df = changes_df.drop("version", "age")
        if not latest_snapshot:
            return changes_df
        unchanged_df = self._snapshots.read(latest_snapshot).join(
            changes_df, self.key, "anti"
        )
        return changes_df.unionByName(unchanged_df.drop("version"))

    def compact(self) -> None:
        """Write the current rows as a snapshot so that reads can skip older versions."""
        latest = self.latest_version()
        if latest is not None and latest not in self._snapshots.versions():
            self._snapshots.write(self.read(before=latest + 1), latest)
