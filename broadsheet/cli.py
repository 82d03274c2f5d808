"""Run any job from the command line. Job options are derived from the job's function signature."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from broadsheet.plans import (
    articles,
    evaluation,
    exploration,
    factorisation,
    ingestion,
    maintenance,
    onboarding,
    preparation,
    ratings,
    segmentation,
    serving,
    streams,
)
from broadsheet.session import build_session
from broadsheet.sources.dataset import MissingInputError
from broadsheet.sources.event_log import BadLineError
from broadsheet.sources.folders import HiddenFileError
from broadsheet.sources.output import Output

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    onboarding,
    ingestion,
    maintenance,
    preparation,
    exploration,
    ratings,
    articles,
    factorisation,
    segmentation,
    serving,
    evaluation,
    streams,
)
_COMMON_PARAMETERS = ("spark", "data_dir", "output_dir")


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by job name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: object, default: object
) -> None:
    if hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(hint) is Sequence:
        kwargs = {"type": typing.get_args(hint)[0], "nargs": "+"}
    else:
        kwargs = {"type": next(iter(typing.get_args(hint)), hint)}
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="broadsheet", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; spark-submit sets it on a cluster"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        hints = typing.get_type_hints(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "output_dir", help="folder for the job's tables and its result"
        )
        subparser.add_argument(
            "--show", type=int, default=10, help="result rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in _COMMON_PARAMETERS:
                _add_option(
                    subparser, parameter.name, hints[parameter.name], parameter.default
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job and publish its result as the table ``results/<job>``."""
    options = vars(build_parser(modules).parse_args(argv))
    name = options.pop("job")
    show_rows = options.pop("show")
    output_dir = options["output_dir"]
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    job = discover_jobs(modules)[name]
    spark = build_session(options.pop("master"), spark_conf)
    if "output_dir" not in inspect.signature(job).parameters:
        del options["output_dir"]
    try:
        result = job(spark, **options)
    except (MissingInputError, BadLineError, HiddenFileError) as error:
        raise SystemExit(f"{name}: {error}") from error
    table = Output(spark, output_dir).table(f"results/{name}")
    table.publish(result).show(show_rows)
    print(f"Result written to {table.latest().path}")
