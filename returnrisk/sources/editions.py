"""Versioned table snapshots, used to replace a table without deleting files.

Each write creates a new snapshot directory (``edition-000001`` and so on), and readers use the
latest snapshot with a Spark ``_SUCCESS`` marker. An interrupted write therefore leaves the table
unchanged, and a successful write does not affect readers of the previous snapshot.
"""

from pyspark.sql import SparkSession

from returnrisk.sources import folders
from returnrisk.sources.schemas import InputError

_SNAPSHOT_PREFIX = "edition-"
# Matches all snapshots in a table directory, committed or not.
SNAPSHOT_GLOB = f"{_SNAPSHOT_PREFIX}[0-9]*"


def _parse_snapshot_number(edition: str) -> int:
    return int(edition.rpartition(_SNAPSHOT_PREFIX)[2])


def newest(spark: SparkSession, table_glob: str) -> dict[str, str]:
    """Map each table name matching ``table_glob`` to the path of its latest committed snapshot."""
    markers = folders.glob_paths(spark, f"{table_glob}/{SNAPSHOT_GLOB}/_SUCCESS")
    committed = sorted(
        (marker.rpartition("/")[0] for marker in markers), key=_parse_snapshot_number
    )
    return {snapshot_path.split("/")[-2]: snapshot_path for snapshot_path in committed}


def get_current_path(spark: SparkSession, table_path: str) -> str:
    """Return the latest committed snapshot path, or ``table_path`` if there are no snapshots.

    Raises:
        InputError: Snapshots exist, but none has been committed.
    """
    if not folders.count_glob_matches(spark, f"{table_path}/{SNAPSHOT_GLOB}"):
        return table_path
    if not (latest_snapshots := newest(spark, table_path)):
        raise InputError(
            f"No write to {table_path} has been completed; run its job again"
        )
    [snapshot_path] = latest_snapshots.values()
    return snapshot_path


def get_next_path(spark: SparkSession, table_path: str) -> str:
    """Return the path for the table's next snapshot. Concurrent writers are not supported.

    Raises:
        InputError: The directory contains non-snapshot data that a new subdirectory could corrupt.
    """
    snapshots = folders.glob_paths(spark, f"{table_path}/{SNAPSHOT_GLOB}")
    non_snapshot_count = folders.count_glob_matches(
        spark, f"{table_path}/[^_.]*"
    ) - len(snapshots)
    if non_snapshot_count or (
        not snapshots and folders.find_first_data_file(spark, table_path)
    ):
        raise InputError(
            f"{table_path} holds files that are no earlier output; not writing there"
        )
    return f"{table_path}/{_SNAPSHOT_PREFIX}{max(map(_parse_snapshot_number, snapshots), default=0) + 1:06}"
