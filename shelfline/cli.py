"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import textwrap
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.jobs import AREAS, JOBS
from shelfline.plans.loading import LoadRefusedError
from shelfline.reports.reading_order import sort_report
from shelfline.session import build_session
from shelfline.sources.dataset import SchemaError
from shelfline.sources.inbox import Inbox
from shelfline.sources.warehouse import ConcurrentWriteError

OPTION_TYPES = {
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
CSV_OUTPUT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Errors whose messages are clear enough to report without a stack trace.
EXPECTED_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    FileNotFoundError,
    LoadRefusedError,
    SchemaError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then show its result or write it to a new directory."""
    args = build_parser().parse_args(argv)
    job = JOBS[args.job]
    kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    if "inbox" in kwargs:
        kwargs["inbox"] = Inbox(args.inbox, interval=args.interval)
    try:
        result = sort_report(args.job, job(build_session(), **kwargs))
        if args.output:
            _write_result(result, args.output, args.format)
        else:
            result.show(args.show, truncate=False)
    except EXPECTED_ERRORS as error:
        raise SystemExit(f"shelfline {args.job}: {error}") from error


def build_parser() -> argparse.ArgumentParser:
    overview = (
        textwrap.fill(
            f"{area}: {', '.join(job.__name__ for job in jobs)}", subsequent_indent="  "
        )
        for area, jobs in AREAS.items()
    )
    parser = argparse.ArgumentParser(
        prog="shelfline",
        epilog="\n".join(overview),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        command = subparsers.add_parser(name, description=inspect.getdoc(job))
        for parameter in _get_job_parameters(job):
            _add_option(command, parameter)
        command.add_argument("--output", help="write the result to this new folder")
        command.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def _write_result(result: DataFrame, path: str, file_format: str) -> None:
    """Write the result to `path`. CSV doesn't support arrays, so they are serialized as JSON."""
    if file_format == "csv":
        json_cols = {
            name: F.to_json(name)
            for name, dtype in result.dtypes
            if dtype.startswith("array")
        }
        result.withColumns(json_cols).write.csv(path, **CSV_OUTPUT)
    else:
        result.write.save(path, format=file_format)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is bool:
        command.add_argument(flag, action="store_true")
        return
    # Require `target`: the default is a scratch directory, which is unusable after the CLI exits.
    is_required = parameter.default is parameter.empty or parameter.name == "target"
    command.add_argument(
        flag,
        type=OPTION_TYPES.get(parameter.annotation, str),
        required=is_required,
        default=parameter.default,
        help=None if is_required else "default: %(default)s",
    )
    if parameter.annotation is Inbox:
        command.add_argument(
            "--interval", help='keep a stream polling, such as every "1 minute"'
        )
