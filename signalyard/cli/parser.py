"""Derive each command's CLI arguments from its function signature.

The first parameter, the Spark session, is skipped. Parameters without a default become positional
arguments and the rest become options. A dataclass default expands to one option per field.
"""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields, is_dataclass, replace
from types import ModuleType, UnionType
from typing import Any, Literal, Union, get_args, get_origin

from pyspark.sql import SparkSession

MAX_SHOWN_CHOICES = 10

_REQUIRED = inspect.Parameter.empty


def iter_public_functions(module: ModuleType) -> Iterator[Callable]:
    """Yield the public functions defined in a module, excluding imported ones."""
    for name, value in vars(module).items():
        if (
            inspect.isfunction(value)
            and value.__module__ == module.__name__
            and name[0] != "_"
        ):
            yield value


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin in (UnionType, Union):
        return _get_argument_options(type_args[0])
    if origin is list:
        return {"nargs": "+", **_get_argument_options(type_args[0])}
    if origin is Literal:
        return {
            "choices": type_args,
            "metavar": "NAME" if len(type_args) > MAX_SHOWN_CHOICES else None,
        }
    return {"action": "store_true"} if annotation is bool else {"type": annotation}


def _add_argument(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
):
    if default is _REQUIRED:
        parser.add_argument(name, **_get_argument_options(annotation))
    else:
        flag = f"--{name.replace('_', '-')}"
        help_text = (
            None if default is None or annotation is bool else f"default: {default}"
        )
        parser.add_argument(
            flag, default=default, help=help_text, **_get_argument_options(annotation)
        )


def build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in the given modules."""
    parser = argparse.ArgumentParser(prog="signalyard")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (
        function for module in modules for function in iter_public_functions(module)
    ):
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(_command=command)
        for parameter in _get_command_parameters(command):
            if is_dataclass(settings := parameter.default):
                for field in fields(settings):
                    _add_argument(
                        subparser, field.name, field.type, getattr(settings, field.name)
                    )
            else:
                _add_argument(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise show this many rows"
        )
    return parser


@dataclass(frozen=True)
class Invocation:
    """A parsed command line."""

    values: dict[str, Any]

    @property
    def name(self) -> str:
        """The command's name."""
        return self.values["_command"].__name__

    @property
    def save(self) -> str | None:
        """The output directory, or None if the result should not be saved."""
        return self.values["save"]

    @property
    def show(self) -> int:
        """The number of rows to show."""
        return self.values["show"]

    def _argument(self, parameter: inspect.Parameter) -> Any:
        if is_dataclass(settings := parameter.default):
            return replace(
                settings, **{f.name: self.values[f.name] for f in fields(settings)}
            )
        return self.values[parameter.name]

    def call(self, spark: SparkSession) -> Any:
        """Call the command function with the parsed arguments."""
        command = self.values["_command"]
        return command(spark, *map(self._argument, _get_command_parameters(command)))
