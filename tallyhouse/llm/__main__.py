"""Run a predefined corpus query on a directory of tables and write the result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = ArgumentParser(prog="python -m tallyhouse.llm", description=__doc__)
    parser.add_argument("query", choices=sorted(queries_by_name))
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a path that does not exist yet")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
