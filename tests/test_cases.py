"""Check the case tables against the upstream reports they are built from."""

import pandas as pd
import pytest

from returnrisk.analytics import history, rings, triage
from returnrisk.cli import build_parser
from returnrisk.jobs.cases import CaseTables, look_up_case, run_case_job
from tests.helpers import assert_rows_equal, get_data_dir


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("cases"))


@pytest.fixture(scope="module")
def files(spark, output) -> CaseTables:
    """Run the job twice with the same output directory and return the second run's tables."""
    command = f"cases --data-dir {get_data_dir('sf0.001')} --output-dir {output}"
    args = build_parser().parse_args(command.split())
    args.run(spark, args)
    return run_case_job(spark, get_data_dir("sf0.01"), output)


@pytest.fixture(scope="module")
def cases(files) -> pd.DataFrame:
    return files.cases.toPandas().set_index("customer_id")


def test_top_factors_and_linked_fraudsters_match_upstream_reports(cases, shop, fitted):
    factors_pdf = (
        triage.risk_factor_breakdown(*fitted).toPandas().sort_values("position")
    )
    expected = factors_pdf.groupby("customer_id").feature.agg(list)
    assert cases.top_factors.map(list).to_dict() == expected.to_dict()

    rings_df = rings.account_rings(shop.customers, shop.orders)
    fraudsters_pdf = rings_df.join(
        shop.customers.where("is_fraudster"), "customer_id"
    ).toPandas()
    for customer_id, case in cases.iterrows():
        is_linked = (fraudsters_pdf.ring_id == case.ring_id) & (
            fraudsters_pdf.customer_id != customer_id
        )
        assert case.linked_fraudsters == is_linked.sum()


def test_open_cases_have_full_history_and_closed_cases_have_none(
    spark, cases, shop, output
):
    top_priority_id = cases.priority.idxmin()
    closed_id = cases.index[cases.priority.isna()][0]
    case_tables = look_up_case(spark, output, top_priority_id)
    assert case_tables.cases.first().priority == 1
    assert_rows_equal(
        case_tables.case_orders[shop.orders.columns],
        history.customer_orders(shop.orders, top_priority_id),
    )
    assert_rows_equal(
        case_tables.case_returns, history.return_timeline(shop.returns, top_priority_id)
    )
    assert [df.count() for df in look_up_case(spark, output, closed_id)] == [1, 0, 0]
