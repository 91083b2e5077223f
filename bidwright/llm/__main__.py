"""Run a predefined corpus query: ``python -m bidwright.llm QUERY FOLDER [--output PATH]``."""

import argparse
import inspect
from collections.abc import Sequence

from bidwright.llm import queries
from bidwright.session import build_session
from bidwright.sources.stored import publish


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and show its first rows."""
    parser = argparse.ArgumentParser("bidwright.llm", description=queries.__doc__)
    parser.add_argument("--master", help="Spark master; the cluster's own if left out")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument("data_dir")
            subparser.add_argument(
                "--output", help="store the whole result in this folder"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(build_session(args.master), args.data_dir)
    (publish(result_df, args.output) if args.output else result_df).show(truncate=60)


if __name__ == "__main__":
    main()
