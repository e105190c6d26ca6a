"""``python -m dustline.llm REPORT --data-dir DIR --output PATH`` writes one operator's report as Parquet."""

import argparse

from dustline.llm.queries import REPORTS
from dustline.session import build_session, save


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m dustline.llm", description="Prepare a training corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__.replace("_", "-"), help=report.__doc__
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder that holds each table as NAME.parquet",
        )
        subparser.add_argument("--output", required=True, help="where the report goes")
    args = parser.parse_args()
    save(
        args.report(build_session(f"dustline {args.report.__name__}"), args.data_dir),
        args.output,
    )


if __name__ == "__main__":
    main()
