"""Command-line interface: one subcommand per query, plus catalog, resume, merge, CSV load and streaming jobs."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from policyloom import queries
from policyloom.jobs.catalog import build_catalog_report, save_in_catalog
from policyloom.jobs.merge import merge_late_rows
from policyloom.jobs.restart import ResumableRun
from policyloom.session import build_session
from policyloom.sources.catalog import Sources
from policyloom.sources.delimited import load_delimited
from policyloom.sources.folders import Folder
from policyloom.sources.schemas import SOURCES
from policyloom.sources.tables import Table
from policyloom.streaming import matching, report, totals, winners
from policyloom.streaming.feeds import Destination, read_feed

_OPTION_HELP = {
    "input_dir": "the folder that holds the extracts, <extract>.parquet",
    "output_dir": "where to publish; without it, the first rows are shown",
    "replace": "supersede what is already published there",
    "strict": "stop at a malformed date or agent code instead of reading it as null",
    "first_day": "the first day of the period, YYYY-MM-DD",
    "last_day": "the last day of the period, YYYY-MM-DD",
    "month": "rewrite only this month, YYYY-MM",
    "run_id": "names the run, for example by its business date; give the same one to resume it",
    "late_dir": "extracts that hold only the late rows; they must be in the input folder too",
    "extract": "the name of the extract",
    "text_dir": "the folder of comma-separated files",
    "job": "policy_report, latest_application, first_lead, daily_leads, lead_application_match or cover_totals",
    "landing_dir": "the folder in which files arrive, <extract>/*.parquet",
    "interval": 'keep running and look for files this often, such as "5 minutes"',
    "buckets": "how many folders the table is divided into; about one per gigabyte that it will reach",
    "names_file": 'a JSON file with the maps "tables" (source to table) and "columns" (column to its name there)',
    "result_table": "the catalog table to store the report as",
}


def catalog_report(
    spark: SparkSession, names_file: str, result_table: str, replace: bool = False
) -> DataFrame:
    """Build the policy report from catalog tables in any schema and save it as a catalog table."""
    mappings = json.loads(Path(names_file).read_text(encoding="utf-8"))
    return build_catalog_report(
        spark,
        mappings.get("tables", {}),
        mappings.get("columns", {}),
        result_table,
        replace=replace,
    )


def resume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str,
    replace: bool = False,
) -> DataFrame:
    """Build the policy report in checkpointed stages, or resume an interrupted run."""
    sources = Sources.from_extracts(spark, input_dir, checked=True)
    return ResumableRun(sources, output_dir, run_id, replace=replace).run()


def merge(
    spark: SparkSession, input_dir: str, late_dir: str, output_dir: str
) -> DataFrame:
    """Merge late-arriving rows into the published policy report and list the policies that changed."""
    late_files = Folder(spark, late_dir).names()
    late_sources = Sources.from_extracts(spark, late_dir, checked=True)
    source_names = [
        name
        for name, source in SOURCES.items()
        if f"{source.extract}.parquet" in late_files
    ]
    late_dfs = {
        name: late_sources[name]
        for name in source_names
        if not late_sources[name].isEmpty()
    }
    return merge_late_rows(
        Table(spark, output_dir),
        Sources.from_extracts(spark, input_dir, checked=True),
        late_dfs,
    )


def load_text(
    spark: SparkSession,
    extract: str,
    text_dir: str,
    output_dir: str,
    replace: bool = False,
) -> DataFrame:
    """Load a CSV extract into a typed table."""
    return load_delimited(spark, text_dir, extract, output_dir, replace=replace)


def stream(
    spark: SparkSession,
    job: str,
    landing_dir: str,
    input_dir: str,
    output_dir: str,
    interval: str | None = None,
    buckets: int = Destination.buckets,
) -> DataFrame:
    """Run a streaming job that updates a table as files arrive. The input directory holds the static sources."""
    static_sources = Sources.from_extracts(spark, input_dir)
    sink = Destination(output_dir, interval, buckets)

    def read_stream(extract: str) -> DataFrame:
        return read_feed(spark, f"{landing_dir}/{extract}", extract)

    jobs = {
        "policy_report": lambda: report.start_policy_report(
            read_stream("policies"), static_sources, sink
        ),
        "latest_application": lambda: winners.start_latest_application(
            read_stream("applications"), sink
        ),
        "first_lead": lambda: winners.start_first_lead(
            read_stream("leads"), static_sources, sink
        ),
        "daily_leads": lambda: totals.start_daily_leads(read_stream("leads"), sink),
        "lead_application_match": lambda: matching.start_lead_application_match(
            read_stream("leads"), read_stream("applications"), sink
        ),
        "cover_totals": lambda: totals.start_cover_totals(read_stream("covers"), sink),
    }
    if job not in jobs:
        raise ValueError(
            f"no streaming job is called {job}; there are {', '.join(jobs)}"
        )
    jobs[job]().awaitTermination()
    return Table(spark, sink.table_dir).read()


def get_query_functions() -> list[Callable[..., DataFrame]]:
    """Return the functions of `policyloom.queries` in definition order."""
    return [
        f
        for f in vars(queries).values()
        if inspect.isfunction(f) and f.__module__ == queries.__name__
    ]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Expected errors, such as an already existing report, exit with a message and status 1."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    catalog_table = options.pop("save_as")
    spark = build_session(options.pop("master"))
    command_params = inspect.signature(command).parameters
    try:
        result_df = command(
            spark,
            **{
                name: value for name, value in options.items() if name in command_params
            },
        )
        if options["output_dir"] and "output_dir" not in command_params:
            result_df = Table(spark, options["output_dir"]).publish(
                result_df, replace=options["replace"]
            )
        if catalog_table:
            result_df = save_in_catalog(
                result_df, catalog_table, replace=options["replace"]
            )
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="policyloom", description="Policy reporting for a life insurer, on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (
        *get_query_functions(),
        catalog_report,
        resume,
        merge,
        load_text,
        stream,
    ):
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary.replace("%", "%%"), description=summary
        )
        _add_options(subparser, command)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame]
) -> None:
    """Derive CLI options from the command's signature, and add the output options it does not declare itself."""

    def add_option(name: str, **kwargs: object) -> None:
        parser.add_argument(
            f"--{name.replace('_', '-')}", help=_OPTION_HELP[name], **kwargs
        )

    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        if parameter.annotation is bool:
            add_option(parameter.name, action="store_true")
        elif parameter.annotation is date:
            add_option(parameter.name, type=date.fromisoformat, required=True)
        elif parameter.annotation is int:
            add_option(parameter.name, type=int, default=parameter.default)
        else:
            add_option(parameter.name, required=parameter.default is parameter.empty)
    if all(parameter.name != "output_dir" for parameter in parameters):
        add_option("output_dir")
    if all(parameter.name != "replace" for parameter in parameters):
        add_option("replace", action="store_true")
    parser.add_argument(
        "--save-as", metavar="TABLE", help="also store the result as a catalog table"
    )
    parser.set_defaults(command=command)
