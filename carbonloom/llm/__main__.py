"""Run one corpus query and save its result: `python -m carbonloom.llm --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from carbonloom.llm import queries
from carbonloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(__package__, description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument("data", help="the folder that holds the input table")
            subparser.add_argument(
                "output", help="a new folder for the result, as Parquet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
