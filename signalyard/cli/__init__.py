"""Command-line interface. Each public function in the command modules is a subcommand."""

from collections.abc import Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from signalyard.cli import (
    connections,
    files,
    graph,
    judging,
    learning,
    queries,
    stores,
    streams,
)
from signalyard.cli.parser import Invocation, build_parser
from signalyard.reporting import enable_report_logging
from signalyard.session import build_session
from signalyard.streaming.runtime import RunningJob
from signalyard.workspace import cleanup_work_folders

COMMAND_MODULES = (
    connections,
    streams,
    files,
    stores,
    graph,
    learning,
    judging,
    queries,
)


def parse_command_line(
    argv: Sequence[str] | None, modules: Sequence[ModuleType] = COMMAND_MODULES
) -> Invocation:
    """Parse command-line arguments, exiting before Spark starts if they are invalid."""
    return Invocation(vars(build_parser(modules).parse_args(argv)))


def execute(spark: SparkSession, command: Invocation) -> DataFrame:
    """Run a command to completion and return its result."""
    result = command.call(spark)
    return result.finish() if isinstance(result, RunningJob) else result


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = COMMAND_MODULES
) -> None:
    """Run the requested command, then save its result or show the first rows."""
    command = parse_command_line(argv, modules)
    enable_report_logging()
    spark = build_session(f"signalyard {command.name}")
    try:
        result_df = execute(spark, command)
        if command.save:
            result_df.write.parquet(command.save)
        else:
            result_df.show(command.show, truncate=60)
    finally:
        cleanup_work_folders(spark)
