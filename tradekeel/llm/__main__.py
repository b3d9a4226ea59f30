"""Apply one corpus operator to a folder's documents, and write its report as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tradekeel.llm import queries
from tradekeel.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tradekeel.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            command = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.set_defaults(query=query)
            command.add_argument(
                "folder", help="the folder that holds documents.parquet"
            )
            command.add_argument("output", help="a new folder for the result")
            command.add_argument(
                "--master", help="the Spark master, unless spark-submit names one"
            )
    args = parser.parse_args(argv)
    args.query(spark or build_session(args.master), args.folder).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
