"""Command-line interface, run with `python -m scoreloom COMMAND` or through spark-submit."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs import JOBS
from scoreloom.plans.backlog import feed_nights, load_backlog, night_log
from scoreloom.plans.cleanup import clean_landing
from scoreloom.plans.load import ROW_COUNTS, MatchStrategy
from scoreloom.plans.nightly import run_nightly
from scoreloom.reports.publishing import register_report_views, write_reports
from scoreloom.session import build_session
from scoreloom.sources.store import Snapshot
from scoreloom.sources.tables import (
    create_model_store,
    open_model_store,
    read_with_inferred_schema,
    read_model,
    count_table_rows,
)
from scoreloom.sources.workspace import save_table

EXIT_FAILURE = 1
# The run finished, but at least one delivery was rejected.
EXIT_DELIVERY_REJECTED = 3

_IDENTITIES = {
    "either-key": MatchStrategy.EITHER_KEY,
    "student-id": MatchStrategy.STUDENT_ID,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is _cmd_list_jobs:
        return _cmd_list_jobs()
    try:
        return arguments.command(
            build_session(settings=dict(arguments.conf)), arguments
        )
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"scoreloom: {error}", file=sys.stderr)
        return EXIT_FAILURE


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scoreloom")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many result rows to print"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="a Spark setting, KEY=VALUE",
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_load_command(
        name: str, handler, source_arg: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(source_arg)
        subparser.add_argument("model")
        subparser.add_argument(
            "--match",
            choices=_IDENTITIES,
            required=True,
            help="either-key replaces every student of a delivered school, student-id those named",
        )
        return subparser

    init_parser = add_command("init", _cmd_init)
    init_parser.add_argument("model")
    init_parser.add_argument(
        "--tables", help="a folder of NAME.parquet tables to start from"
    )

    clean_parser = add_command("clean", _cmd_clean)
    clean_parser.add_argument("landing")
    clean_parser.add_argument("output")

    nightly_parser = add_load_command("nightly", _cmd_nightly, "landing")
    nightly_parser.add_argument(
        "--cleaned", action="store_true", help="the files were cleaned elsewhere"
    )

    backlog_parser = add_load_command("backlog", _cmd_backlog, "data")
    backlog_parser.add_argument(
        "--cleaned",
        action="append",
        default=[],
        type=date.fromisoformat,
        metavar="DATE",
        help="a night that was cleaned elsewhere",
    )

    publish_parser = add_command("publish", _cmd_publish)
    publish_parser.add_argument("model")
    publish_parser.add_argument("output")

    sql_parser = add_command("sql", _cmd_sql)
    sql_parser.add_argument("location")
    sql_parser.add_argument("statement")

    run_parser = add_command("run", _cmd_run)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data", help="a folder of NAME.parquet tables, or a model")
    run_parser.add_argument(
        "--output", help="where the job writes its own tables and files"
    )
    run_parser.add_argument(
        "--save", help="a new folder for the job's result, as Parquet"
    )
    run_parser.add_argument(
        "--secret-file", type=Path, help="holds the secret behind pseudonyms"
    )

    add_command("jobs", _cmd_list_jobs)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> int:
    result.show(arguments.rows, truncate=False)
    return 0


def _report_outcomes(
    outcomes: DataFrame, success_status: str, arguments: argparse.Namespace
) -> int:
    sort_columns = [
        column for column in ("file_date", "delivery") if column in outcomes.columns
    ]
    _output_result(outcomes.orderBy(sort_columns), arguments)
    return (
        0
        if outcomes.filter(outcomes["status"] != success_status).isEmpty()
        else EXIT_DELIVERY_REJECTED
    )


def _cmd_init(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Create a model, empty or on top of existing tables."""
    create_model_store(spark, arguments.model, arguments.tables)
    return _output_result(
        count_table_rows(read_model(spark, arguments.model).tables()), arguments
    )


def _cmd_clean(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Clean the text files of a landing folder into files of the same layout."""
    outcomes = clean_landing(spark, arguments.landing, arguments.output)
    return _report_outcomes(outcomes, "cleaned", arguments)


def _cmd_nightly(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Validate, clean and load the files that have landed since the last run."""
    match_strategy = _IDENTITIES[arguments.match]
    outcomes = run_nightly(
        spark,
        arguments.landing,
        arguments.model,
        match_strategy,
        clean=not arguments.cleaned,
    )
    return _report_outcomes(
        outcomes.drop("stamp", "digest", "header_line"), "loaded", arguments
    )


def _cmd_backlog(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Clean and load the rows of a folder's feed_raw table that are not yet in the model."""
    raw_df = read_with_inferred_schema(spark, arguments.data, "feed_raw")
    initial_snapshot = open_model_store(spark, arguments.model)
    match_strategy = _IDENTITIES[arguments.match]
    updated_snapshot = load_backlog(
        initial_snapshot,
        raw_df,
        feed_nights(raw_df),
        match_strategy,
        cleaned=arguments.cleaned,
        counted=ROW_COUNTS,
    )
    outcomes = night_log(updated_snapshot, ROW_COUNTS).filter(
        f"version > {initial_snapshot.version}"
    )
    return _report_outcomes(outcomes, "loaded", arguments)


def _cmd_publish(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Store the six standard reports as tables."""
    reports = write_reports(spark, read_model(spark, arguments.model), arguments.output)
    return _output_result(
        count_table_rows({name: reports.table(name) for name in reports.folders}),
        arguments,
    )


def _cmd_sql(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run SQL against the tables at a location, including the standard reports for a model."""
    snapshot = Snapshot.open(spark, arguments.location)
    tables = {name: snapshot.table(name) for name in snapshot.folders}
    if "students" in snapshot or not tables:
        register_report_views(spark, arguments.location)
        tables |= read_model(spark, arguments.location).tables()
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return _output_result(spark.sql(arguments.statement), arguments)


def _cmd_run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run any job by name."""
    job = JOBS[arguments.job]
    options = {"output": arguments.output} if arguments.output else {}
    if arguments.secret_file:
        options["secret"] = arguments.secret_file.read_text().strip()
    try:
        inspect.signature(job).bind(spark, arguments.data, **options)
    except TypeError as error:
        raise ValueError(f"{arguments.job}: {error}") from None
    result = job(spark, arguments.data, **options)
    return _output_result(
        save_table(result, arguments.save) if arguments.save else result, arguments
    )


def _cmd_list_jobs() -> int:
    """List the jobs available to the `run` command."""
    for name, job in JOBS.items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")
    return 0
