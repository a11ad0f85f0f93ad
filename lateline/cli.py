"""Command-line interface: one subcommand per job, with options derived from its parameters."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lateline.functions.delays import LATE_THRESHOLD_S
from lateline.functions.times import TIME_ZONE
from lateline.plans.catalog import JOBS, Job
from lateline.plans.poll_files import alerts_from_poll_files
from lateline.reporter import Reporter
from lateline.session import build_session
from lateline.sources.csv_files import timetable_records
from lateline.sources.files import (
    read_archive_files,
    read_poll_log,
    read_response_files,
    read_watch_files,
)

_PARSERS = {int: int, float: float, date: date.fromisoformat}


def alert_from_files(
    spark: SparkSession,
    watches: str,
    archives: str,
    responses: str,
    output_dir: str,
    poll_log: str | None = None,
    force: bool = False,
    threshold_s: int = LATE_THRESHOLD_S,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Run the pipeline on JSON watch files and folders of timetable ZIPs and realtime messages.

    With a `poll_log`, timeouts and empty error responses also trigger the error alert.
    """
    reporter = Reporter(read_watch_files(spark, watches), output_dir, threshold_s, zone)
    if poll_log:
        polls = read_poll_log(spark, poll_log, responses)
    else:
        polls = read_response_files(spark, responses)
    return reporter.run(read_archive_files(spark, archives), polls, force=force)


COMMANDS: dict[str, Job] = {
    "alert_from_files": alert_from_files,
    "alerts_from_poll_files": alerts_from_poll_files,
    "scan_timetable_csv": timetable_records,
    **JOBS,
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(flag, required=True)
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        converter = _PARSERS.get(parameter.annotation, str)
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=converter, default=parameter.default, help=help_text
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser("lateline", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-as", help="write the result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and either write its result to Parquet or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    output_path = options.pop("save_as")
    result = COMMANDS[name](build_session(f"lateline {name}"), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
