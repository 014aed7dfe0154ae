"""Shared pytest fixtures for the Spark session and test data."""

from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from returnrisk.detectors.ensemble import score_customers
from returnrisk.features.customers import engineer_features
from returnrisk.features.scaling import FeatureScaler, materialize_and_fit_scaler
from returnrisk.session import build_session, materialize
from returnrisk.sources.datasets import Shop, read_shop
from tests.helpers import get_data_dir, in_memory
from tests.messy import write_messy_copy, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a daylight saving time zone; results must not depend on the time zone."""
    session = build_session(
        "returnrisk-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator:
    """Override the Spark session config for one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def for_each(subtests: pytest.Subtests) -> Callable:
    """Run one subtest per name concurrently, since small Spark jobs spend most of their time idle."""

    def run_subtests(names: Collection[str], check: Callable[[str], None]) -> None:
        with ThreadPoolExecutor(max_workers=6) as pool:
            for name, future in [(name, pool.submit(check, name)) for name in names]:
                with subtests.test(name):
                    future.result()

    return run_subtests


@pytest.fixture
def spread_out(settings) -> None:
    """Disable partition coalescing and auto-broadcast joins so small tables run like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the medium-sized tables with injected nulls, NaNs, duplicates and hot keys."""
    folder = tmp_path_factory.mktemp("messy")
    write_messy_copy(get_data_dir("sf0.01"), folder)
    return str(folder)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables that contain only edge-case values."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(get_data_dir("sf0.001"), folder)
    return str(folder)


@pytest.fixture(scope="session")
def shop(spark: SparkSession) -> Shop:
    return read_shop(spark, get_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def fitted(shop: Shop) -> tuple[DataFrame, FeatureScaler]:
    """Return the shop's features and the scaler fitted to them."""
    return materialize_and_fit_scaler(
        engineer_features(shop.products, shop.orders, shop.returns)
    )


@pytest.fixture(scope="session")
def scored(shop: Shop) -> DataFrame:
    return materialize(score_customers(shop))


@pytest.fixture(scope="session")
def scores(scored: DataFrame) -> pd.DataFrame:
    return in_memory(scored)
