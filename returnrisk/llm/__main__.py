"""Write one operator's report: ``python -m returnrisk.llm NAME --data-dir IN --output-dir OUT``."""

import argparse

from returnrisk.llm.queries import REPORTS
from returnrisk.session import build_session
from returnrisk.sources.files import write_table


def main() -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="returnrisk.llm", description="Report on a text corpus."
    )
    parser.add_argument("name", choices=reports, metavar="NAME", help="%(choices)s")
    parser.add_argument(
        "--data-dir", required=True, help="folder with the Parquet tables"
    )
    parser.add_argument(
        "--output-dir", required=True, help="gets the report as a subfolder"
    )
    args = parser.parse_args()
    with build_session() as spark:
        report_df = reports[args.name](spark, args.data_dir)
        print("Wrote", write_table(report_df, args.output_dir, args.name))


if __name__ == "__main__":
    main()
