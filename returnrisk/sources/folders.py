"""Path and directory listing utilities for any file system that Spark can read."""

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(path) or ())


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so that paths can be compared."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString().rstrip("/")


def find_first_data_file(spark: SparkSession, location: str) -> str | None:
    """Return the name of the first data file found under ``location``, or None if there is none."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return None
    statuses = fs.listStatusIterator(path)
    while statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        data_file = (
            name
            if status.isFile()
            else find_first_data_file(spark, status.getPath().toString())
        )
        if data_file:
            return data_file
    return None
