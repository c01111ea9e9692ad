"""Run one corpus operator over a data folder and save its result."""

import argparse
from collections.abc import Sequence

from watchlake.llm.queries import QUERIES
from watchlake.session import build_session, get_local_settings


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser("python -m watchlake.llm", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine, tuned for so many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "data_dir", help="a folder with one <table>.parquet per table"
        )
        subparser.add_argument("out", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(
        "watchlake llm", get_local_settings(args.cores) if args.cores else None
    )
    args.query(spark, args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
