"""Command-line interface: ``python -m joulecast <job> --help``.

Each job is a function registered in ``commands``. Its parameters become flags, and a parameter
annotated with a settings dataclass expands to one flag per field.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import UTC, datetime
from types import NoneType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import SparkSession

from joulecast.commands import COMMANDS
from joulecast.session import build_session


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    if NoneType in get_args(annotation):
        return _get_argument_options(get_args(annotation)[0])
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is tuple:
        return {"nargs": "*"}
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": _parse_timestamp if annotation is datetime else annotation}


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation is not SparkSession
    ]


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        if is_dataclass(parameter.annotation):
            _add_arguments(parser, parameter.annotation)
            continue
        options = _get_argument_options(parameter.annotation)
        if parameter.default is inspect.Parameter.empty:
            options["required"] = True
        else:
            options |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **options)


def _build_kwargs(function: Callable, args: dict[str, Any]) -> dict[str, Any]:
    def resolve_value(parameter: inspect.Parameter) -> Any:
        if is_dataclass(parameter.annotation):
            return parameter.annotation(**_build_kwargs(parameter.annotation, args))
        value = args[parameter.name]
        return tuple(value) if isinstance(value, list) else value

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(function)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "joulecast", description="Telemetry jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, function in COMMANDS.items():
        doc = inspect.getdoc(function)
        _add_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc),
            function,
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a session if none is provided."""
    args = vars(build_parser().parse_args(argv))
    function = COMMANDS[args["job"]]
    kwargs = _build_kwargs(function, args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("joulecast").setLevel(logging.INFO)
    uses_delta = args.get("table_format") == "delta"
    function(spark or build_session(f"joulecast {args['job']}", uses_delta), **kwargs)
