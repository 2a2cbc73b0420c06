"""Command-line interface for running jobs and queries on a folder of tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from fractions import Fraction
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from tilegrid import jobs, plans, streaming
from tilegrid.options import ChartOptions
from tilegrid.session import get_session
from tilegrid.sources.store import Store

RESULT = "result"

Commands = dict[str, Callable[..., DataFrame]]

# Maps a parameter's type annotation to its argparse settings.
_FLAGS = {
    "str": {},
    "int": {"type": int},
    "Fraction": {"type": Fraction},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "*"},
    "Mapping[str, Any]": {
        "nargs": "*",
        "type": lambda pair: pair.split("=", 1),
        "metavar": "K=V",
    },
}


def get_chart_commands() -> Commands:
    """Return the chart jobs and queries, keyed by name."""
    packages = (jobs, streaming, plans)
    modules = [
        module
        for pkg in packages
        for module in iter_modules(pkg.__path__, f"{pkg.__name__}.")
    ]
    return discover_commands(*[import_module(module.name) for module in modules])


def discover_commands(*modules: ModuleType) -> Commands:
    """Return the public ``(spark, folder, ...) -> DataFrame`` functions defined in ``modules``."""
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and _is_command(member)
    }


def main(argv: Sequence[str] | None = None, available: Commands | None = None) -> None:
    """Run a command and show the first rows of its result."""
    available = available or get_chart_commands()
    parser = _build_parser(available)
    args = vars(parser.parse_args(argv))
    command = available[args.pop("command")]
    parameters = inspect.signature(command).parameters
    if "options" in parameters:
        try:
            args["options"] = _pop_chart_options(args, parameters["options"].default)
        except ValueError as exc:
            parser.error(str(exc))
    result_folder = None if "output" in parameters else args.pop("output", None)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tilegrid").setLevel(logging.INFO)
    spark = get_session()
    result = command(spark, **args)
    if result_folder:
        store = Store(spark, result_folder)
        result = store.replace(RESULT, result)
        store.commit()
    result.show(truncate=40)


def _pop_chart_options(args: dict, defaults: ChartOptions) -> ChartOptions:
    """Pop the chart options from the parsed arguments and apply them over ``defaults``."""
    option_names = [option.name for option in fields(ChartOptions)]
    overrides = {name: args.pop(name) for name in option_names if name in args}
    if overrides.keys() & {"colors", "palette_name"}:
        overrides = {"colors": None, "palette_name": None} | overrides
    return replace(defaults, **overrides)


def _is_command(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "folder"]
        and signature.return_annotation == "DataFrame"
    )


def _build_parser(available: Commands) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tilegrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in available.items():
        description = inspect.getdoc(command)
        parameters = inspect.signature(command).parameters
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            epilog=inspect.getdoc(ChartOptions) if "options" in parameters else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--output", help="the folder in which to keep the results"
        )
        for parameter in list(parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.name == "options":
                for option in fields(ChartOptions):
                    _add_flag(subparser, option.name, option.type)
            elif parameter.name != "output":
                _add_flag(subparser, parameter.name, parameter.annotation)
    return parser


def _add_flag(parser: argparse.ArgumentParser, name: str, annotation: str) -> None:
    parser.add_argument(
        f"--{name.replace('_', '-')}", **_FLAGS[annotation.removesuffix(" | None")]
    )
