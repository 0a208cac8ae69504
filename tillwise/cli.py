"""Command-line interface: ``python -m tillwise JOB SOURCE [options]``. Options are derived from job signatures."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tillwise.errors import TillwiseError
from tillwise.plans import (
    cleaning,
    customers,
    dashboard,
    end_to_end,
    estimates,
    exports,
    loading,
    merges,
    quality,
    reports,
    scoring,
    segmentation,
)
from tillwise.session import start_session
from tillwise.sources.exports import write_csv
from tillwise.streaming import raw_feeds, sales
from tillwise.streaming.runner import Pace

log = logging.getLogger(__name__)

JOB_MODULES = (
    end_to_end,
    loading,
    merges,
    cleaning,
    quality,
    reports,
    customers,
    segmentation,
    scoring,
    estimates,
    dashboard,
    exports,
    raw_feeds,
    sales,
)

EXIT_REFUSED = 1
EXIT_CHECK_FAILED = 3


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take ``spark`` and ``source`` first, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(job).parameters)[:2] == ["spark", "source"]
    }


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is None:
            subparser.add_argument(
                flag, help="a folder that the job writes to (default: a new one)"
            )
        elif isinstance(default, Pace):
            subparser.add_argument(
                "--batch-bytes",
                type=int,
                help="input per micro-batch (default: 1 GB per core)",
            )
            subparser.add_argument(
                "--interval", help="keep polling at this interval, such as '1 minute'"
            )
        elif isinstance(default, tuple):
            subparser.add_argument(flag, nargs="+", default=default)
        else:
            subparser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )


def _build_parser(
    modules: Sequence[ModuleType], description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwise", description=description)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the location of the input tables")
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result (default: print its first rows)",
        )
        subparser.add_argument(
            "--csv",
            action="store_true",
            help="write the result as CSV instead of Parquet",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    about: str = "Sales analytics and customer segmentation on Spark.",
) -> int:
    """Run one job and return an exit code that lets a scheduler distinguish an aborted job from a failed check."""
    options = vars(_build_parser(modules, about).parse_args(argv))
    job, output, as_csv = (options.pop(name) for name in ("job", "output", "csv"))
    if "interval" in options:
        options["pace"] = Pace(options.pop("batch_bytes"), options.pop("interval"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)

    try:
        result_df = job(start_session(f"tillwise {job.__name__}"), **options)
    except TillwiseError as error:
        log.error("%s", error)
        return EXIT_REFUSED
    if output is None:
        result_df.show(truncate=40)
    elif as_csv:
        write_csv(result_df, output)
    else:
        result_df.write.parquet(output)
    return (
        EXIT_CHECK_FAILED
        if "passed" in result_df.columns
        and not result_df.filter("NOT passed").isEmpty()
        else 0
    )
