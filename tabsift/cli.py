"""Run a job from the command line, exposing its keyword parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from tabsift.plans import (
    customer_preparation,
    exchange,
    flowers,
    points,
    property_clusters,
    property_profile,
    property_quality,
    segment_models,
    segment_reports,
    segmentation,
    snapshot,
    snapshot_analysis,
    snapshot_models,
    streams,
    transactions,
)
from tabsift.runtime import scratch_group
from tabsift.session import build_session
from tabsift.sources.parquet import require_replaceable, write_table

JOB_MODULES = (
    snapshot,
    snapshot_analysis,
    snapshot_models,
    property_profile,
    property_quality,
    property_clusters,
    transactions,
    customer_preparation,
    segmentation,
    segment_reports,
    segment_models,
    flowers,
    points,
    exchange,
    streams,
)


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in ``modules`` that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job from ``modules`` selected on the command line, and show or write its result."""
    jobs = find_jobs(modules)
    options = vars(_parser(jobs).parse_args(argv))
    name = options.pop("job")
    master = options.pop("master")
    result_path = options.pop("result")
    spark = build_session(master, dict(options.pop("conf")))
    with scratch_group(name):
        if result_path is None:
            jobs[name](spark, **options).show()
        else:
            # Fail fast on an invalid output path, since the job may run for hours.
            require_replaceable(spark, result_path)
            write_table(jobs[name](spark, **options), result_path)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabsift", description="Profile, clean, split and segment large tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("data_dir", help="the folder that holds the source tables")
        command.add_argument(
            "--result",
            help="store the result as Parquet here instead of showing its first rows",
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            help="a Spark setting, KEY=VALUE",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            command.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **_argument_options(parameter),
            )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _argument_options(parameter: inspect.Parameter) -> dict:
    match parameter.default:
        case date():
            return {"type": date.fromisoformat}
        case int() | float():
            return {"type": type(parameter.default)}
        case (tuple(), *_):
            return {
                "nargs": "*",
                "type": lambda text: tuple(map(float, text.split(","))),
            }
        case tuple():
            return {"nargs": "*"}
    return {}
