"""Tests for checkpoint and work directory resolution and concurrent Spark actions."""

from unittest.mock import MagicMock

import pytest

from returnrisk.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    get_shared_dir,
    new_work_dir,
)


def create_mock_session(master: str, checkpoint_dir: str | None) -> MagicMock:
    spark = MagicMock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.setCheckpointDir.side_effect = lambda path: (
        spark.sparkContext.getCheckpointDir.configure_mock(return_value=f"{path}/app")
    )
    return spark


def test_work_dirs_are_unique_and_under_configured_dir(spark):
    first = new_work_dir(spark, "x")
    second = new_work_dir(spark, "x")
    assert first != second and first.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_configured_dir_is_set_as_checkpoint_dir():
    spark = create_mock_session("yarn", "hdfs:///shared/")
    assert get_shared_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(create_mock_session(master, None))


def test_local_mode_reuses_one_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = create_mock_session("local[2]", None)
    assert get_shared_dir(spark) == get_shared_dir(spark)
    assert get_shared_dir(spark).startswith(str(tmp_path))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
