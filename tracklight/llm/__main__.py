"""Run a predefined corpus query, and show the first rows or write the full result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tracklight.llm import queries
from tracklight.session import RECOMMENDED_SETTINGS


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = ArgumentParser(prog="python -m tracklight.llm", description=__doc__)
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of input tables, each named <table>.parquet",
    )
    parser.add_argument("--output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("tracklight")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
    result = queries_by_name[args.name](spark, args.data)
    if args.output is None:
        result.show()
    else:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
