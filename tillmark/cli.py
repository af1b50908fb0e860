"""Command-line interface: one subcommand per job, with the job's keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillmark.functions.rules import Thresholds
from tillmark.plans import (
    evaluation,
    features,
    fitting,
    offers,
    prediction,
    reports,
    scores,
    segments,
    studies,
    uploads,
)
from tillmark.plans.prediction import Stored
from tillmark.session import start_session
from tillmark.sources.tables import Inbox
from tillmark.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    features,
    scores,
    segments,
    uploads,
    fitting,
    prediction,
    reports,
    evaluation,
    studies,
    offers,
    streams,
)


def discover_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _add_option(subparser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    if option.annotation is Thresholds:
        subparser.add_argument(
            flag, nargs=3, type=float, default=(), metavar=("DAYS", "LINES", "SPEND")
        )
    elif option.annotation is Inbox:
        subparser.add_argument(
            flag,
            metavar="FOLDER",
            help="where new files arrive (default: the table's folder)",
        )
        subparser.add_argument("--files-per-batch", type=int)
    elif option.annotation is Stored:
        subparser.add_argument(
            "--models",
            metavar="FOLDER",
            help="a fit's or study's output (default: the data folder)",
        )
        subparser.add_argument(
            "--features",
            metavar="TABLE",
            help="stored member features (default: from the lines)",
        )
    elif option.annotation == Sequence[str]:
        subparser.add_argument(
            flag, nargs="+", default=option.default, help="default: %(default)s"
        )
    elif option.annotation is bool:
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=option.default
        )
    elif option.default is option.empty:
        subparser.add_argument(flag, required=True)
    else:
        arg_type = option.annotation if option.annotation in (int, float) else str
        subparser.add_argument(
            flag, type=arg_type, default=option.default, help="default: %(default)s"
        )


def _value(args: argparse.Namespace, option: inspect.Parameter) -> object:
    if option.annotation is Stored:
        return Stored(args.models, args.features)
    value = getattr(args, option.name)
    if option.annotation is Thresholds:
        return Thresholds(*value)
    return Inbox(value, args.files_per_batch) if option.annotation is Inbox else value


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillmark", description="Customer segmentation on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet table",
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run a job from `jobs` (default: `discover_jobs()`), then preview its result or write it to Parquet."""
    jobs = jobs or discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        options = {
            option.name: _value(args, option) for option in _get_job_options(job)
        }
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)

    result_df = job(start_session(), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(30, truncate=40)
