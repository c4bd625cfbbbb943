"""Command-line interface: `score` runs the scoring job, `run` runs any other job, and `list` lists those jobs."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import UTC, datetime
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from moodmill import learning, plans, streaming
from moodmill.inference.scorer import ModelFailure, RunStopped
from moodmill.plans.scoring.flags import add_flags, run_with_flags
from moodmill.schemas import SchemaMismatch
from moodmill.session import build_session

Job = Callable[..., DataFrame]

PACKAGES = (plans, streaming, learning)
EXIT_FAILURE = 1
EXIT_STOPPED_EARLY = 3

_log = logging.getLogger(__name__)


def main(
    arguments: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    packages: Sequence[ModuleType] = PACKAGES,
) -> int:
    """Run a command on the jobs in `packages` and return its exit code. Arguments are validated before Spark starts."""
    jobs = find_jobs(packages)
    parser = _build_parser(jobs)
    flags = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        if flags.command == "score":
            print(run_with_flags(spark or build_session(), flags).publication.folder)
        elif flags.command == "run":
            _run(jobs[flags.job], flags, parser, spark)
        else:
            for name, job in jobs.items():
                print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    except RunStopped as error:
        _log.warning("%s", error)
        return EXIT_STOPPED_EARLY
    except (ModelFailure, SchemaMismatch) as error:
        _log.error("%s", error)
        return EXIT_FAILURE
    return 0


def find_jobs(packages: Sequence[ModuleType] = PACKAGES) -> dict[str, Job]:
    """Discover jobs, keyed by name: public functions whose only positional parameters are `spark` and `data_dir`."""
    jobs = {}
    for package in packages:
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs.update(
                (name, job)
                for name, job in functions
                if job.__module__ == module.name and _is_job(job)
            )
    return dict(sorted(jobs.items()))


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    keyword_kinds = (inspect.Parameter.KEYWORD_ONLY, inspect.Parameter.VAR_KEYWORD)
    positional_names = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.kind not in keyword_kinds
    ]
    return positional_names == [
        "spark",
        "data_dir",
    ] and not function.__name__.startswith("_")


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "moodmill", description="Sentiment scoring and reporting for social posts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    add_flags(
        subparsers.add_parser(
            "score", help="score one platform's posts and publish them as JSON Lines"
        )
    )
    subparsers.add_parser("list", help="name the jobs that can be run")
    run_parser = subparsers.add_parser(
        "run", help="run a job, and show or save its result"
    )
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--data_dir", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--save_to",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )
    return parser


def _option(text: str) -> tuple[str, Any]:
    """Parse `NAME=VALUE`, trying the value as JSON, then an ISO timestamp (UTC by default), then a plain string."""
    name, value = text.split("=", 1)
    with suppress(ValueError):
        return name, json.loads(value)
    with suppress(ValueError):
        timestamp = datetime.fromisoformat(value)
        return name, timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    return name, value


def _run(
    job: Job,
    flags: argparse.Namespace,
    parser: argparse.ArgumentParser,
    spark: SparkSession | None,
) -> None:
    try:
        inspect.signature(job).bind(spark, flags.data_dir, **dict(flags.set))
    except TypeError as error:
        parser.error(f"{flags.job}: {error}")
    result_df = job(spark or build_session(), flags.data_dir, **dict(flags.set))
    if flags.save_to:
        result_df.write.parquet(flags.save_to)
    else:
        result_df.show()
