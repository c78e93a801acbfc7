"""Command-line interface: ``tidemill [options] <group> <command> ...``.

Each command is a function in ``tidemill.commands``. Its parameters after the Spark session become
positional arguments, its keyword-only parameters become options, and its docstring becomes the help text.
"""

import argparse
import inspect
import signal
import sys
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from types import ModuleType
from typing import Literal, get_args, get_origin

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemill.commands import ads, cars, devices, feeds, games, models, tables, text
from tidemill.commands.discovery import get_public_functions
from tidemill.folders import scratch_scope
from tidemill.session import build_session, session_settings
from tidemill.sources.bounds import CLI_TRIGGER_LIMITS, FILES_SETTING, RECORDS_SETTING
from tidemill.streaming.control import StreamJob, await_termination
from tidemill.streaming.progress import ProgressLog

COMMAND_GROUPS = {
    "feeds": feeds,
    "devices": devices,
    "cars": cars,
    "ads": ads,
    "text": text,
    "models": models,
    "games": games,
    "tables": tables,
}
SUCCEEDED, FAILED, INTERRUPTED = 0, 1, 130


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    if annotation is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(annotation) is Literal:
        kwargs = {"choices": get_args(annotation)}
    elif get_origin(annotation) is list:
        kwargs = {"nargs": "+"}
    else:
        kwargs = {"type": (get_args(annotation) or [annotation])[0]}

    if parameter.kind is parameter.KEYWORD_ONLY:
        help_text = "default: %(default)s" if parameter.default else None
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            help=help_text,
            **kwargs,
        )
    else:
        parser.add_argument(parameter.name, **kwargs)


def _build_help_kwargs(obj: object) -> dict:
    description = inspect.getdoc(obj).replace("``", "")
    return {
        "help": description.splitlines()[0],
        "description": description,
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }


def build_parser(
    command_groups: Mapping[str, ModuleType] = COMMAND_GROUPS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemill",
        description="Batch and streaming analytics jobs on Spark.",
        epilog="A stream runs until stopped; its --trigger may be an interval such as '30 seconds', or "
        "'available-now' to end after what is waiting. Started again with the same output, it resumes.",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="print so many rows of the result",
    )
    parser.add_argument(
        "--progress",
        metavar="FOLDER",
        help="record the progress of streams in this table",
    )
    for unit, setting in (("files", FILES_SETTING), ("records", RECORDS_SETTING)):
        help_text = f"the most {unit} that a trigger reads from a source; default: {CLI_TRIGGER_LIMITS[setting]}"
        parser.add_argument(
            f"--{unit}-per-trigger",
            type=int,
            dest=setting,
            metavar=unit.upper(),
            help=help_text,
        )
    group_parsers = parser.add_subparsers(required=True, metavar="group")
    for group, module in command_groups.items():
        command_parsers = group_parsers.add_parser(
            group, **_build_help_kwargs(module)
        ).add_subparsers(required=True, metavar="command")
        for name, command in get_public_functions(module).items():
            command_parser = command_parsers.add_parser(
                name.replace("_", "-"), **_build_help_kwargs(command)
            )
            command_parser.set_defaults(command=command)
            for parameter in _get_command_parameters(command):
                _add_argument(command_parser, parameter)
    return parser


def _execute(spark: SparkSession, args: argparse.Namespace) -> None:
    command_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_command_parameters(args.command)
    }
    trigger_limits = {
        setting: str(getattr(args, setting) or spark.conf.get(setting, None) or default)
        for setting, default in CLI_TRIGGER_LIMITS.items()
    }
    with session_settings(spark, trigger_limits):
        result = args.command(spark, **command_kwargs)
    if isinstance(result, StreamingQuery):
        await_termination(result)
        return
    result_df = result.finish() if isinstance(result, StreamJob) else result
    if result_df is not None and args.show:
        result_df.show(args.show, truncate=False)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command in the given Spark session and return an exit code for the scheduler."""
    try:
        with scratch_scope(), (
            ProgressLog(spark, args.progress) if args.progress else nullcontext()
        ):
            _execute(spark, args)
    except KeyboardInterrupt:
        print("tidemill: stopped", file=sys.stderr)
        return INTERRUPTED
    except (PySparkException, ArithmeticError, OSError, ValueError) as error:
        print(f"tidemill: failed: {error}", file=sys.stderr)
        return FAILED
    return SUCCEEDED


def main(
    argv: Sequence[str] | None = None,
    command_groups: Mapping[str, ModuleType] = COMMAND_GROUPS,
) -> int:
    args = build_parser(command_groups).parse_args(argv)
    with build_session(f"tidemill {args.command.__name__}") as spark:
        # Schedulers stop jobs with SIGTERM, so handle it like Ctrl-C to shut streams down gracefully.
        signal.signal(signal.SIGTERM, signal.default_int_handler)
        signal.signal(signal.SIGINT, signal.default_int_handler)
        return run(spark, args)
