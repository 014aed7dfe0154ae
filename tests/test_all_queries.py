"""Invariants that must hold for every named query."""

import pyarrow.parquet as pq
import pytest

from returnrisk.cli.scoring import named_queries
from tests.helpers import get_data_dir
from tests.messy import TABLES

# Expected row counts for reports that emit a fixed set of rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "analysis_report_job": 12,
    "csv_exchange_tables": 30,
    "dataset_integrity_audit": 11,
    "dataset_summary": 1,
    "dbscan_radius_sweep": 4,
    "detector_agreement": 8,
    "evaluate_performance": 4,
    "expensive_threshold": 1,
    "feature_auc": 15,
    "feature_correlations": 5,
    "marketplace_etl": 4,
    "metrics_long": 12,
    "overview_kpis": 1,
    "policy_rejection_impact": 5,
    "roc_curve": 5,
    "score_forward_backtest": 4,
    "score_histogram": 12,
    "threshold_grid": 121,
    "zscore_cutoff_sweep": 6,
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLES:
        schema = pq.read_schema(f"{get_data_dir('sf0.001')}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def test_queries_handle_empty_input_and_avoid_slow_operators(
    spark, empty_folder, monkeypatch, for_each
):
    dataframe_cls = type(spark.range(0))
    queries = named_queries()
    original_checkpoint = dataframe_cls.checkpoint

    def validate_plan(df):
        plan = get_physical_plan(df)
        for slow_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert slow_operator not in plan
        return df

    def check_query(query_name: str) -> None:
        result_df = validate_plan(queries[query_name](spark, empty_folder))
        assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(query_name, 0)

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(validate_plan(df))
    )
    for_each(queries, check_query)
