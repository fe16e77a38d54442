"""Command-line interface for running one of the four pipeline stages, or any job by name."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from courtcast import plans, streaming
from courtcast.models.forest import FULLY_GROWN_SETTINGS, ForestSettings
from courtcast.plans.collection import collect_raw_datasets
from courtcast.plans.end_to_end import forecast_from_feature_layer, process_raw_layer
from courtcast.plans.features import write_feature_layer
from courtcast.plans.forecasts import build_forecast_reports
from courtcast.plans.processing import process_blocks
from courtcast.schemas import SEASONS
from courtcast.session import build_session
from courtcast.sources.datasets import filter_csv_files
from courtcast.sources.raw_files import read_blocks
from courtcast.sources.workspace import Workspace

_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    Sequence[str]: lambda text: text.split(","),
    Sequence[str] | None: lambda text: text.split(","),
    Sequence[int]: lambda text: [int(value) for value in text.split(",")],
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir)``."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _collect(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    return {
        "collected": collect_raw_datasets(
            spark, options.data, options.output, options.seasons
        )
    }


def _process(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    workspace = Workspace(spark, options.output, options.csv)
    if options.quarantine:
        return {
            "catalog": process_blocks(
                filter_csv_files(read_blocks(workspace.raw)), workspace
            )
        }
    return process_raw_layer(workspace, line_breaks=not options.split)


def _features(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    return {
        "playoff dataset": write_feature_layer(
            Workspace(spark, options.output, options.csv)
        )
    }


def _build_forest_settings(
    options: argparse.Namespace, defaults: ForestSettings
) -> ForestSettings:
    cli_values = {
        field.name: getattr(options, field.name) for field in fields(ForestSettings)
    }
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    return replace(
        FULLY_GROWN_SETTINGS if options.fully_grown else defaults, **overrides
    )


def _forecast(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    settings = _build_forest_settings(options, ForestSettings())
    workspace = Workspace(spark, options.output, options.csv)
    return build_forecast_reports(forecast_from_feature_layer(workspace, settings))


def _get_param_parsers(job: Callable) -> dict[str, Callable[[str], object]]:
    """Return a string parser for each job parameter that can be passed with ``--set``."""
    return {
        name: _ARG_PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.annotation in _ARG_PARSERS and name != "data_dir"
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    job = discover_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    parsers = _get_param_parsers(job)
    raw_args = dict(assignment.partition("=")[::2] for assignment in options.set)
    if unknown := raw_args.keys() - parsers.keys():
        raise SystemExit(
            f"{options.job} takes {sorted(parsers)}, but not {sorted(unknown)}"
        )
    job_kwargs = {name: parsers[name](text) for name, text in raw_args.items()}
    if "settings" in parameters:
        job_kwargs["settings"] = _build_forest_settings(
            options, parameters["settings"].default
        )

    if "output_dir" in parameters:
        return {options.job: job(spark, options.data, options.output, **job_kwargs)}
    output_layer = Workspace(spark, options.output).scores
    return {
        options.job: output_layer.write(
            options.job, job(spark, options.data, **job_kwargs)
        )
    }


def _add_forest_options(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("for jobs that grow a forest")
    group.add_argument(
        "--fully-grown", action="store_true", help="split until leaves are pure"
    )
    group.add_argument("--trees", dest="num_trees", type=int)
    for option in ("--seed", "--max-depth", "--min-leaf-rows", "--max-bins"):
        group.add_argument(option, type=int)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courtcast", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe the jobs")

    def add_command(
        name: str, action: Callable, summary: str, reads_tables: bool = False
    ):
        command = commands.add_parser(name, help=summary)
        command.set_defaults(action=action)
        command.add_argument(
            "--output", required=True, help="the root folder of all layers"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print of each result"
        )
        if reads_tables:
            command.add_argument(
                "--data", required=True, help="the folder of the landed tables"
            )
        else:
            command.add_argument(
                "--csv", action="store_true", help="keep all layers as CSV"
            )
        return command

    collect = add_command(
        "collect", _collect, "landed tables to raw CSV datasets", reads_tables=True
    )
    collect.add_argument("--seasons", nargs="+", default=SEASONS)
    process = add_command("process", _process, "raw CSV datasets to clean tables")
    process.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad files and records aside, and go on",
    )
    process.add_argument(
        "--split",
        action="store_true",
        help="read files in pieces; no field may hold a line break",
    )
    add_command("features", _features, "clean tables to modeling datasets")
    _add_forest_options(
        add_command("forecast", _forecast, "modeling datasets to ranked predictions")
    )
    run = add_command("run", _run, "run one job by name", reads_tables=True)
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job; commas separate the values of a list",
    )
    _add_forest_options(run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of each result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return
    for title, df in options.action(build_session(), options).items():
        print(title)
        df.show(options.show, truncate=40)
