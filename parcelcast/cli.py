"""Command-line interface: ``python -m parcelcast <job or plan> --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from parcelcast import jobs, plans, streaming
from parcelcast.jobs.common import JobResult
from parcelcast.session import build_session
from parcelcast.sources.exports import export
from parcelcast.sources.tables import Tables


def get_commands() -> dict[str, Callable]:
    """Discover all jobs (``run_<name>``), plans and streaming jobs, keyed by command name."""
    commands = {}
    for package in (jobs, plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                if func.__module__ != module_info.name or name.startswith("_"):
                    continue
                if package is jobs and name.startswith("run_"):
                    commands[name.removeprefix("run_")] = func
                elif (
                    package is not jobs
                    and "data_dir" in inspect.signature(func).parameters
                ):
                    commands[name] = func
    return commands


def parse_settings(assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` pairs into a dict, nesting dotted keys such as ``a.b=1``.

    Values are parsed as JSON, falling back to the raw string.
    """
    settings: dict[str, Any] = {}
    for dotted_key, raw_value in map(_pair, assignments):
        *parents, name = dotted_key.split(".")
        node = settings
        for parent in parents:
            node = node.setdefault(parent, {})
        try:
            node[name] = json.loads(raw_value)
        except json.JSONDecodeError:
            node[name] = raw_value
    return settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, save its results to the output directory, and print a summary."""
    parser, commands = _build_parser(), get_commands()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(_describe_command(name, func) for name, func in commands.items())
        )
        return
    if args.command not in commands:
        parser.error(f"unknown command {args.command!r}; 'list' shows all")
    if not args.output or not (args.input or args.table):
        parser.error("give --output, and --input or --table")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("parcelcast").setLevel(logging.INFO)
    try:
        summary = _run_command(commands[args.command], args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    print(json.dumps(summary, indent=2))


def _run_command(func: Callable, args: argparse.Namespace) -> dict[str, Any]:
    params = inspect.signature(func).parameters
    settings = parse_settings(args.set)
    table_paths = dict(map(_pair, args.table))
    if table_paths and "tables" not in params:
        raise ValueError(f"{args.command} reads all its tables from --input")
    if unknown := sorted(set(settings) - set(supported := _get_setting_names(func))):
        raise ValueError(
            f"{args.command} has no settings {unknown}; it has {supported}"
        )

    spark = build_session(args.master, dict(map(_pair, args.conf)))
    context = {
        "spark": spark,
        "data_dir": args.input,
        "tables": Tables(spark, args.input, table_paths),
        "output": args.output,
    }
    result = func(
        **{name: context[name] for name in params if name in context}, **settings
    )
    if not isinstance(result, JobResult):
        result = JobResult(result)
    return {
        "metrics": result.metrics,
        "paths": _save_result(spark, result, args.command, args.output),
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parcelcast", description=main.__doc__)
    parser.add_argument(
        "command", help="a job or plan; 'list' shows all, with their settings"
    )
    parser.add_argument(
        "--input", help="the folder that holds <table>.parquet or <table>.csv"
    )
    parser.add_argument(
        "--output", help="the folder to write to; nothing in it is replaced"
    )
    parser.add_argument("--master", help="the Spark master, if not set by spark-submit")
    repeatable = {"action": "append", "default": []}
    parser.add_argument(
        "--table", metavar="NAME=PATH", help="a job's input table", **repeatable
    )
    parser.add_argument(
        "--set", metavar="NAME=VALUE", help="a command's setting", **repeatable
    )
    parser.add_argument(
        "--conf", metavar="NAME=VALUE", help="a Spark setting", **repeatable
    )
    return parser


def _pair(assignment: str) -> tuple[str, str]:
    name, separator, value = assignment.partition("=")
    if not name or not separator:
        raise ValueError(f"expected NAME=VALUE, not {assignment!r}")
    return name, value


def _get_setting_names(func: Callable) -> list[str]:
    params = inspect.signature(func).parameters.values()
    return [p.name for p in params if p.kind is p.KEYWORD_ONLY and p.name != "output"]


def _describe_command(name: str, func: Callable) -> str:
    lines = [name, f"    {inspect.getdoc(func).splitlines()[0]}"]
    if settings := _get_setting_names(func):
        lines.append(f"    settings: {', '.join(settings)}")
    return "\n".join(lines)


def _save_result(
    spark: SparkSession, result: JobResult, command: str, output: str
) -> dict[str, str]:
    writers = {
        command: result.table.write.parquet,
        **{name: df.write.parquet for name, df in result.side_tables.items()},
        **{f"{name}_model": model.save for name, model in result.models.items()},
    }
    saved_paths = {
        name: export(spark, writer, output, name) for name, writer in writers.items()
    }
    return result.paths | saved_paths
