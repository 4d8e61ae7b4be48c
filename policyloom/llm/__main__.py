"""The command line of the corpus queries: python -m policyloom.llm QUERY --input-dir ... --output-dir ..."""

import argparse
import inspect
from collections.abc import Sequence

from policyloom.llm import queries
from policyloom.session import build_session
from policyloom.sources.tables import Table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and publish its result."""
    parser = argparse.ArgumentParser(
        prog="policyloom.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument(
                "--input-dir",
                required=True,
                help="the folder of tables, <table>.parquet",
            )
            subparser.add_argument(
                "--output-dir", required=True, help="where to publish the result"
            )
            subparser.add_argument(
                "--replace",
                action="store_true",
                help="supersede what is already published there",
            )
            subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = build_session(options.master)
    table = Table(spark, options.output_dir)
    if table.exists() and not options.replace:
        parser.exit(
            1, f"{parser.prog}: {table.path} is already published; ask to replace it\n"
        )
    table.publish(
        options.query(spark, options.input_dir), replace=options.replace
    ).show()


if __name__ == "__main__":
    main()
