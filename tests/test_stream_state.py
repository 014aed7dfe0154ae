"""Check that state store overhead stays small relative to a stream's input volume."""

from functools import partial

import pytest
from pyspark.sql.streaming import StreamingQuery

from returnrisk.sources.schemas import ORDERS, PRODUCTS, RETURNS
from returnrisk.streaming import runtime
from returnrisk.streaming.runtime import (
    StreamConfig,
    StreamJob,
    pre_aggregate,
    file_stream_reader,
)
from tests.helpers import assert_rows_equal, table


def get_state_operator_metrics(query: StreamingQuery, operator_name: str) -> list:
    """Return the metrics of the named stateful operator across the query's recent micro-batches."""
    all_metrics = (
        metrics
        for progress in query.recentProgress
        for metrics in progress.stateOperators
    )
    return [metrics for metrics in all_metrics if metrics.operatorName == operator_name]


def test_pre_aggregate_emits_sorted_runs_of_bounded_size(spark, settings, monkeypatch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "1600"})
    df = spark.range(0, 3_000, 1, 1).selectExpr("id * 7 % 1000 AS k", "1L AS n")
    assert pre_aggregate(df, ["k"]).collect() == [(key, 3) for key in range(1_000)]

    monkeypatch.setattr(runtime, "RUN_BYTES", 10_000)
    assert_rows_equal(pre_aggregate(df, ["k"]), df)


def test_state_store_does_not_track_total_row_count(spark, tmp_path):
    config = StreamConfig(str(tmp_path), state_partitions=2)
    spark.range(100).write.parquet(config.path("feed"))
    stream = file_stream_reader(spark).schema("id bigint").parquet(config.path("feed"))
    query = config.append(stream.dropDuplicates(), "ids")
    with StreamJob([query], partial(spark.read.parquet, config.path("ids"))) as job:
        assert_rows_equal(job.catch_up(), spark.range(100))
    metrics = get_state_operator_metrics(query, "dedupe")[0]
    assert (metrics.numRowsUpdated, metrics.numRowsTotal) == (100, 0)
