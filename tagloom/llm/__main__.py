"""Run a predefined corpus query and write its result as Parquet."""

import argparse
import inspect

from tagloom.llm import queries
from tagloom.settings import session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tagloom.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("target", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](session(args.query), args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
