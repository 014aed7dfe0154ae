"""Shared streaming utilities: file sources, pre-aggregation, sinks and job lifecycle."""

import threading
import time
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from returnrisk.functions.columns import literal, named_columns
from returnrisk.session import SHUFFLE_PARTITIONS_KEY
from returnrisk.sources import folders
from returnrisk.sources.keyed_table import KeyedTable
from returnrisk.sources.schemas import TableSpec, require_columns

BatchHandler = Callable[[DataFrame, int], object]

FILES_PER_BATCH = 1_000
# Bytes of a task's input to pre-aggregate and sort at a time. Does not affect results.
RUN_BYTES = 32 << 20

# State is retained for every order and customer ever seen, so store it on disk, not on the heap.
# Values set on the session take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs an extra lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On local disks Hadoop already checksums every file, and its default rename implementation spawns
# several processes, which would dominate the runtime of a small batch.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Sentinel values that the reader fills in to distinguish a missing column from null values.
_ABSENT = {
    "string": "'(column absent from file)'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "double": "-1.2345678E-300D",
    "timestamp_ntz": "TIMESTAMP_NTZ '1600-02-29 01:02:03.456789'",
}

_start_lock = threading.Lock()


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that takes all new files per batch. By default Spark skips week-old files."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int = FILES_PER_BATCH,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with the declared types.

    The stream contains the declared columns that are listed in ``columns``, which defaults to the
    columns of the existing files, or to all declared columns if there are no files yet. If a later
    file lacks a column in use, the stream fails instead of filling it with nulls. Files beyond
    ``files_per_batch`` are deferred to the next batch.

    Raises:
        InputError: The source lacks a required column.
    """
    if columns is None:
        has_files = folders.find_first_data_file(spark, folder)
        columns = spark.read.parquet(folder).columns if has_files else spec.columns
    schema, validation_exprs = StructType(), {}
    for field in StructType.fromDDL(spec.ddl):
        if (name := field.name) in columns:
            sentinel = _ABSENT.get(spec.columns[name], "NULL")
            schema.add(name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel})
            message = literal(
                f"A file of the feed '{spec.name}' lacks the column {name}"
            )
            validation_exprs[name] = (
                f"if({name} = {sentinel}, raise_error({message}), {name})"
            )
    reader = file_stream_reader(spark).option("maxFilesPerTrigger", files_per_batch)
    stream_df = (
        reader.schema(schema).parquet(folder).select(*named_columns(**validation_exprs))
    )
    require_columns(stream_df, spec.name, spec.required)
    return stream_df


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing each once it reaches ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def pre_aggregate(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the non-key columns by ``keys`` within each chunk of a task's input.

    Spark does no partial aggregation before streaming joins and deduplication. Combining rows
    map-side keeps a hot key from overloading one partition and its state store.

    Rows are emitted in long runs sorted by the first key. State is stored in key order, so sorted
    access is faster than random access.
    """
    keys, columns, run_bytes = list(keys), stream_df.columns, RUN_BYTES
    sum_columns = [column for column in columns if column not in keys]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, run_bytes):
            groups = chunk.group_by(keys, use_threads=False)
            sums = groups.aggregate([(column, "sum") for column in sum_columns])
            sums = sums.combine_chunks().sort_by(keys[0])
            arrays = [
                sums[f"{name}_sum" if name in sum_columns else name] for name in columns
            ]
            yield from pa.table(arrays, names=columns).to_batches(max_chunksize=10_000)

    return stream_df.mapInArrow(aggregate_batches, stream_df.schema.toNullable())


def deduplicate_skewed(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream of narrow rows in which one row may be heavily repeated."""
    return pre_aggregate(stream_df, stream_df.columns).dropDuplicates()


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class StreamConfig:
    """Output location and runtime settings for a streaming job.

    Attributes:
        folder: The directory for the job's checkpoints and tables.
        interval: The processing-time trigger interval.
        state_partitions: The number of state store partitions, fixed when the job first starts.
            Defaults to the session's number of shuffle partitions.
    """

    folder: str
    interval: str = "0 seconds"
    state_partitions: int | None = None

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{name}"

    def table(self, spark: SparkSession, name: str, *key: str) -> KeyedTable:
        """Return one of the job's keyed tables, used as an upsert target."""
        return KeyedTable(spark, self.path(name), key)

    def append(self, stream_df: DataFrame, name: str) -> StreamingQuery:
        """Append every row to a Parquet table, exactly once."""
        writer = stream_df.writeStream.format("parquet").option("path", self.path(name))
        return self._start(stream_df.sparkSession, writer, name)

    def appended(self, stream_df: DataFrame, name: str) -> DataFrame:
        """Read the output of a running ``append`` of ``stream_df`` as a downstream query's source.

        There is no per-trigger file limit, so the downstream query always gets whole batches.
        """
        return (
            file_stream_reader(stream_df.sparkSession)
            .schema(stream_df.schema)
            .parquet(self.path(name))
        )

    def for_each_batch(
        self, stream_df: DataFrame, name: str, mode: str, action: BatchHandler
    ) -> StreamingQuery:
        """Call ``action`` with each batch and its ID. The last batch may be replayed on restart."""
        writer = stream_df.writeStream.outputMode(mode).foreachBatch(action)
        return self._start(stream_df.sparkSession, writer, name)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        """Start the query. It copies the session config at startup, so overrides are temporary."""
        is_local = folders.qualify_path(spark, self.folder).startswith("file:")
        defaults = STATE_DEFAULTS | (LOCAL_DISK_DEFAULTS if is_local else {})
        settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
        if self.state_partitions:
            settings[SHUFFLE_PARTITIONS_KEY] = str(self.state_partitions)
        writer = writer.option("checkpointLocation", self.path(f"checkpoints/{name}"))
        with _start_lock, _override_conf(spark, settings):
            return writer.trigger(processingTime=self.interval).start()


@contextmanager
def all_or_none() -> Iterator[list[StreamingQuery]]:
    """Yield a list to collect a job's queries, and stop them all if a later one fails to start."""
    queries = []
    try:
        yield queries
    except BaseException:
        for query in queries:
            query.stop()
        raise


@dataclass(frozen=True)
class StreamJob:
    """A job's running queries, upstream first, and output tables. Stops on context manager exit."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]
    tables: Sequence[KeyedTable] = ()

    def catch_up(self) -> DataFrame:
        """Block until all available files are processed, then return the current result."""
        for query in self.queries:
            query.processAllAvailable()
        return self.result()

    def run(self, compact_every: float = 3_600) -> None:
        """Block until a query stops or fails, compacting tables every ``compact_every`` seconds."""
        last_compaction_time = time.monotonic()
        while not any(query.awaitTermination(1) for query in self.queries):
            if time.monotonic() - last_compaction_time >= compact_every:
                for table in self.tables:
                    table.compact()
                last_compaction_time = time.monotonic()

    def stop(self) -> None:
        """Stop all queries. Restarting with the same directory resumes from the checkpoints."""
        for query in self.queries:
            query.stop()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.stop()
