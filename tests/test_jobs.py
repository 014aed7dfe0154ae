"""End-to-end tests for batch jobs, mostly run through the CLI."""

from contextlib import nullcontext
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from returnrisk.cli import build_parser, main
from returnrisk.detectors.ensemble import FLAGS, score_customers
from returnrisk.features.counters import FEATURES
from returnrisk.features.customers import engineer_features
from returnrisk.ingest.marketplace import to_shop
from returnrisk.jobs import models, rescoring
from returnrisk.plans import marketplace, scoring
from returnrisk.sources.datasets import read_marketplace, read_shop
from returnrisk.sources.files import read_published_table
from tests.helpers import assert_rows_equal, get_data_dir


@pytest.fixture
def run(spark):
    """Return a function that runs a CLI command in the test Spark session."""

    def run_command(command_line: str) -> None:
        args = build_parser().parse_args(command_line.split())
        args.run(spark, args)

    return run_command


def get_latest_version_dir(table_dir: Path) -> Path:
    return max(table_dir.glob("edition-*/_SUCCESS")).parent


def read_csv(table_dir: Path) -> pd.DataFrame:
    parts = (
        pd.read_csv(part)
        for part in sorted(get_latest_version_dir(table_dir).glob("*.csv"))
    )
    return pd.concat(parts, ignore_index=True)


def read_parquet(table_dir: Path) -> pd.DataFrame:
    return pd.read_parquet(get_latest_version_dir(table_dir))


@pytest.fixture
def lean_files(tmp_path) -> Path:
    """Write one CSV file per shop table, without labels or optional return columns."""
    columns_by_table = {
        "customers": ["customer_id", "registration_date"],
        "products": ["price", "category", "product_id"],
        "orders": [
            "order_id",
            "customer_id",
            "product_id",
            "order_date",
            "total_amount",
        ],
        "returns": [
            "return_id",
            "order_id",
            "customer_id",
            "product_id",
            "refund_amount",
        ],
    }
    data_dir = tmp_path / "lean"
    data_dir.mkdir()
    for name, columns in columns_by_table.items():
        pdf = pd.read_parquet(
            f"{get_data_dir('sf0.001')}/shop_{name}.parquet", columns=columns
        )
        pdf.to_csv(data_dir / f"{name}.csv", index=False)
    return data_dir


def test_generate_then_score_then_rerun_without_labels(
    run, tmp_path, lean_files, capsys
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    run(f"generate --customers 300 --orders 6000 --output-dir {data_dir}")
    run(f"score --data-dir {data_dir} --output-dir {output_dir}")
    scores = read_csv(output_dir / "scores")
    top_customers = scores.sort_values(
        ["fraud_score", "customer_id"], ascending=[False, True]
    ).head(10)
    assert scores.shape == (300, 22)
    assert (
        read_csv(output_dir / "top_customers").customer_id.tolist()
        == top_customers.customer_id.tolist()
    )
    assert (
        read_csv(output_dir / "performance").fraudsters.tolist()
        == [scores.is_fraudster.sum()] * 4
    )
    assert "Composite Score" in capsys.readouterr().out

    file_args = " ".join(f"--{path.stem} {path}" for path in lean_files.iterdir())
    run(f"score {file_args} --output-dir {output_dir}")
    customer_ids = pd.read_csv(lean_files / "orders.csv").customer_id
    assert len(read_csv(output_dir / "scores")) == customer_ids.nunique()
    assert read_csv(output_dir / "performance").empty
    assert "no labels" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["score", "report"])
def test_invalid_input_fails_before_writing_output(
    spark, tmp_path, lean_files, capsys, monkeypatch, command
):
    monkeypatch.setattr("returnrisk.cli.build_session", lambda: nullcontext(spark))
    argv = f"{command} --data-dir {lean_files} --output-dir {tmp_path}/out".split()
    (lean_files / "customers.csv").write_text(
        "customer_id,registration_date\nA,yesterday\n"
    )
    assert main(argv) == 1 and "'registration_date'" in capsys.readouterr().err
    (lean_files / "returns.csv").unlink()
    assert main(argv) == 1 and "'returns' is missing" in capsys.readouterr().err
    assert (
        main([*argv, "--orders", "x.csv"]) == 1
        and "not both" in capsys.readouterr().err
    )
    assert not (tmp_path / "out").exists()


def test_feature_plan_scans_only_parquet(spark, lean_files):
    input_files = engineer_features(*read_shop(spark, str(lean_files))[1:]).inputFiles()
    assert input_files and all(path.endswith(".parquet") for path in input_files)


def test_converted_marketplace_export_loads_as_shop_tables(spark, run, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "new" / "shop"
    raw_dir.mkdir()
    for name in ("customers", "products", "orders", "order_items", "reviews"):
        pdf = pd.read_parquet(f"{get_data_dir('sf0.001')}/market_{name}.parquet")
        pdf.to_csv(raw_dir / f"acme_{name}_dataset.csv", index=False)
    for _ in range(2):
        run(f"marketplace --data-dir {raw_dir} --output-dir {output_dir}")
    expected = to_shop(read_marketplace(spark, get_data_dir("sf0.001")))
    for actual_df, expected_df in zip(read_shop(spark, str(output_dir)), expected):
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows_equal(actual_df, expected_df)


def test_marketplace_customers_with_equal_features_get_equal_flags(spark):
    actual = marketplace.marketplace_score_job(spark, get_data_dir("sf0.01")).toPandas()
    assert actual.duplicated(list(FEATURES)).any()
    assert actual.duplicated(list(FEATURES)).equals(
        actual.duplicated([*FEATURES, *FLAGS])
    )
    assert actual.fraud_score.notna().all() and actual.fraud_score.max() == 1
    assert actual.is_fraudster.isna().all() and not actual.total_refunded.any()


def test_model_fitted_on_all_data_matches_scoring_job(spark, run, scored, tmp_path):
    common_args = f"--data-dir {get_data_dir('sf0.01')} --model-dir {tmp_path}/model"
    run(f"fit-model {common_args}")
    run(f"apply-model {common_args} --output-dir {tmp_path} --format parquet")
    assert_rows_equal(read_published_table(spark, str(tmp_path), "scores"), scored)


def test_model_fitted_on_history_uses_historical_mean_and_stddev(spark, shop, scores):
    orders, returns = models.before(scoring.HISTORY_END_DATE, shop.orders, shop.returns)
    historical = score_customers(
        shop._replace(orders=orders, returns=returns)
    ).toPandas()
    historical, current = (
        pdf.set_index("customer_id").sort_index() for pdf in (historical, scores)
    )
    train_features = historical[list(FEATURES)]
    z_scores = (current[list(FEATURES)] - train_features.mean()) / (
        train_features.std(ddof=0) + 1e-10
    )
    is_outlier = (z_scores.abs().max(axis=1) > 3) & (current.total_returns > 0)
    actual = scoring.saved_model_scoring(spark, get_data_dir("sf0.01"))
    assert_rows_equal(
        actual.select("customer_id", "statistical_anomaly"), is_outlier.items()
    )

    merged = scoring.rescore_and_merge(spark, get_data_dir("sf0.01")).toPandas()
    merged = merged.set_index("customer_id").sort_index()
    assert merged.fraud_score.equals(current.fraud_score)
    assert merged.previous_score.dropna().equals(historical.fraud_score)


def test_model_fitted_on_empty_history_flags_no_customers(spark):
    actual = scoring.saved_model_scoring(
        spark, get_data_dir("sf0.001"), date(2000, 1, 1)
    )
    assert_rows_equal(
        actual.select(*FLAGS, "fraud_score").distinct(), [(False, False, False, 0.0)]
    )


def test_merge_scores_is_idempotent_and_preserves_previous_scores(spark, tmp_path):
    def make_scores_df(**scores):
        rows = [
            (customer_id, int(3 * score), score)
            for customer_id, score in scores.items()
        ]
        return spark.createDataFrame(
            rows, ["customer_id", "total_returns", "fraud_score"]
        )

    target_table = rescoring.score_table(spark, str(tmp_path))
    rescoring.merge_scores(target_table, make_scores_df(a=0.0, b=1.0, c=1.0), "monday")
    for _ in range(2):
        rescoring.merge_scores(
            target_table, make_scores_df(a=1.0, b=0.0, c=1.0, d=0.0), "tuesday"
        )
        assert_rows_equal(
            target_table.read().drop("run_id"),
            [
                ("a", 0, 3, 0.0, 1.0, "up"),
                ("b", 3, 0, 1.0, 0.0, "down"),
                ("c", 3, 3, 1.0, 1.0, "same"),
                ("d", None, 0, None, 0.0, "new"),
            ],
        )


def test_maintenance_commands(run, tmp_path, capsys):
    data_dir = get_data_dir("sf0.001")
    run(f"export --data-dir {data_dir} --output-dir {tmp_path}/copy")
    run(f"plant-returns --data-dir {data_dir} --output-dir {tmp_path}/copy")
    run(
        f"rescore --data-dir {tmp_path}/copy --table-dir {tmp_path}/scores --run-id first"
    )
    assert " new|" in capsys.readouterr().out
    table_arg = f"--table-dir {tmp_path}/orders"
    run(f"store-orders --orders {tmp_path}/copy/orders {table_arg}")
    uploads_arg = f"--uploads {data_dir}/order_uploads.parquet"
    run(f"uploads {uploads_arg} --output-dir {tmp_path} {table_arg} --compact")
    merged = read_parquet(tmp_path / "orders" / "snapshots" / "version=1")
    assert set(merged.order_id) > set(read_parquet(tmp_path / "valid").order_id)
    run(
        f"query suspicious_phrase_matches --data-dir {data_dir} --output-dir {tmp_path}"
    )
    assert (
        read_csv(tmp_path / "suspicious_phrase_matches")
        .terms.str.startswith('["')
        .all()
    )
