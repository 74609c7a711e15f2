"""Command-line interface with one subcommand per query, job, stream and model.

A command's options are derived from its function's keyword parameters. Jobs and streams write
their own tables under the environment's ``output``; other results are written there under the
command name.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from patronlens import jobs, models, plans, streaming
from patronlens.environment import Environment
from patronlens.errors import SegmentationError
from patronlens.scratch import scratch_scope
from patronlens.session import build_session
from patronlens.settings import TenantSettings
from patronlens.sinks import StoredTable

log = logging.getLogger(__name__)

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (jobs, plans, streaming, models)
    for name in package.__all__
}

OPTIONS = {
    "settings": {
        "type": Path,
        "required": True,
        "metavar": "JSON",
        "help": "file with the tenant's settings",
    },
    "as_of": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "date to report on (default: today in UTC)",
    },
    "analysis_time": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "time to measure recency up to, in UTC unless it has an offset "
        "(default: the latest order, or in a scheduled run the start of its date)",
    },
    "order_limit": {"type": int, "help": "read only this many orders, for a trial"},
    "start_empty": {
        "action": "store_true",
        "help": "do not start the table from stored_segments",
    },
    "tenants": {"nargs": "+", "help": "replace only these tenants"},
    "months": {"type": int, "help": "how many months to look back"},
    "months_ahead": {"type": int, "help": "how many months to project"},
    "days": {"type": int, "help": "how many days to cover"},
    "resume": {
        "action": "store_true",
        "help": "compute only the dates that are not stored yet",
    },
    "load_cuts": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "load dates to split a backlog at",
    },
    "interval": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "top_percentile": {
        "type": float,
        "help": "percentile of raw scores at which the scale should end",
    },
    "per_tenant": {"type": int, "help": "how many customers to list for each tenant"},
    "scenarios": {
        "type": json.loads,
        "metavar": "JSON",
        "help": "an object that maps scenario names to changes",
    },
    "bottom_percents": {
        "type": int,
        "nargs": "+",
        "help": "bottom percentiles to try, in percent",
    },
    "vip_minimums": {"type": int, "nargs": "+", "help": "VIP minimums to try"},
    "share": {
        "type": float,
        "help": "share of a table's rows above which an account is listed",
    },
    "campaign": {"help": "name of the campaign, which decides the draw"},
    "one_in": {
        "type": int,
        "help": "put one in so many customers into the control group",
    },
    "clusters": {"type": int, "help": "how many groups to learn"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Validate settings before starting Spark, then run one command. Return 2 on ``SegmentationError``."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("patronlens").setLevel(logging.INFO)
    try:
        environment = Environment.from_yaml(_read(options.pop("env")))
        if "settings" in options:
            options["settings"] = TenantSettings.from_json(_read(options["settings"]))
        run_command(build_session(), options.pop("command"), environment, **options)
    except SegmentationError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0


def run_command(
    spark: SparkSession, name: str, environment: Environment, **options: object
) -> None:
    """Run a command against an environment and clean up its scratch files."""
    parameters = inspect.signature(COMMANDS[name]).parameters
    defaults = {"output": environment.output, "database": environment.database}
    options = {
        key: value for key, value in defaults.items() if key in parameters
    } | options
    with scratch_scope():
        result_df = COMMANDS[name](spark, environment.sources, **options)
        if name not in (*jobs.__all__, *streaming.__all__):
            StoredTable(spark, f"{environment.output}/{name}").replace(result_df)
    log.info("%s has finished", name)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patronlens", description="Behavioural customer segmentation on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "")
        summary = description.partition("\n\n")[0].replace("%", "%%")
        command = commands.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        command.add_argument(
            "--env",
            type=Path,
            required=True,
            metavar="YAML",
            help="the environment file",
        )
        for parameter in inspect.signature(function).parameters:
            if parameter in OPTIONS:
                command.add_argument(
                    f"--{parameter.replace('_', '-')}", **OPTIONS[parameter]
                )
    return parser


def _read(path: Path) -> str:
    try:
        return path.read_text(encoding="utf-8")
    except OSError as error:
        raise SegmentationError(f"cannot read {path}: {error.strerror}") from error
