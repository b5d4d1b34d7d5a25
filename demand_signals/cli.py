"""Command-line interface: ``python -m demand_signals COMMAND DATA_DIR [options]``.

Each query and job is exposed as a subcommand, with options generated from its parameters.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from demand_signals import plans, streaming
from demand_signals.operators.quality import DuplicateKeyError
from demand_signals.session import build_session
from demand_signals.sources.files import Location
from demand_signals.sources.schemas import SchemaError
from demand_signals.sources.versions import superseded_folders
from demand_signals.streaming.runner import Pace

_PACKAGES = (plans, streaming)
_OPTION_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "*"},
}


def discover_commands(
    packages: Sequence[ModuleType] = _PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``packages`` that take ``(spark, data_dir, ...)`` and return a DataFrame."""
    commands = {}
    for package in packages:
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                is_query = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if (
                    is_query
                    and is_public_definition
                    and function.__annotations__["return"] is DataFrame
                ):
                    commands[name] = function
    return commands


def build_parser(packages: Sequence[ModuleType] = _PACKAGES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "demand_signals", description="Run a query or job on a delivery of tables."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in discover_commands(packages).items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the delivered tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new Parquet folder instead",
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            _add_option(subparser, parameter)
    superseded_parser = subparsers.add_parser(
        "superseded_folders",
        help="List the replaced output folders that may be deleted.",
    )
    superseded_parser.add_argument("output_dir")
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = _PACKAGES
) -> None:
    parser = build_parser(packages)
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("demand_signals").setLevel(logging.INFO)
    spark = build_session()
    command = options.pop("command")

    if command == "superseded_folders":
        for folder in superseded_folders(Location(spark, options["output_dir"])):
            print(folder)
        return
    rows_to_show = options.pop("show")
    output_path = options.pop("save")
    if "interval" in options:
        options["pace"] = Pace(options.pop("interval"), options.pop("files_per_batch"))
    try:
        result_df = discover_commands(packages)[command](spark, **options)
    except (FileNotFoundError, SchemaError, DuplicateKeyError) as error:
        parser.exit(1, f"{command}: {error}\n")
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(rows_to_show, truncate=60)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is Pace:
        parser.add_argument(
            "--interval",
            help="keep running and look for files this often, e.g. '5 minutes'",
        )
        parser.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)
    elif parameter.annotation in _OPTION_KWARGS_BY_TYPE:
        is_required = parameter.default is parameter.empty
        base_kwargs = (
            {"required": True}
            if is_required
            else {"default": parameter.default, "help": "default: %(default)s"}
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **base_kwargs,
            **_OPTION_KWARGS_BY_TYPE[parameter.annotation],
        )
