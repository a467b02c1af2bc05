"""The command line: list the jobs, run one on a data folder, or load a day from live APIs."""

from __future__ import annotations

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from datetime import date

from pleamar.functions.messages import FAILED
from pleamar.jobs import discover_jobs
from pleamar.plans.live import load_day
from pleamar.session import build_session
from pleamar.sources.api import ApiSettings
from pleamar.sources.warehouse import Warehouse
from pleamar.workspace import Workspace

# Read secrets from the environment to keep them out of process listings and shell history.
TOKENS_ENV_VAR = "PLEAMAR_API_TOKENS"
JDBC_URL_ENV_VAR = "PLEAMAR_JDBC_URL"
JDBC_USER_ENV_VAR = "PLEAMAR_JDBC_USER"
JDBC_PASSWORD_ENV_VAR = "PLEAMAR_JDBC_PASSWORD"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pleamar", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="show the ready-made jobs").set_defaults(
        command=_list
    )

    run = subparsers.add_parser("run", help="run a ready-made job on a data folder")
    run.set_defaults(command=_run)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument(
        "--output", help="new Parquet folder for the result; default: show some rows"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as home=FOLDER",
    )

    daily = subparsers.add_parser(
        "daily",
        help="download and load one day",
        epilog=f"{TOKENS_ENV_VAR} holds a JSON object with the token of each base address. "
        "The exit status is 1 if any feed's run failed.",
    )
    daily.set_defaults(command=_daily)
    daily.add_argument(
        "--data", required=True, help="folder with the feeds and the series catalog"
    )
    daily.add_argument(
        "--home", required=True, help="folder for everything the load keeps"
    )
    daily.add_argument("--date", type=date.fromisoformat, default=date.today())
    daily.add_argument(
        "--allowance", type=int, default=ApiSettings.allowance, metavar="REQUESTS"
    )
    daily.add_argument(
        "--pause", type=float, default=ApiSettings.pause_seconds, metavar="SECONDS"
    )
    daily.add_argument(
        "--retry-after",
        type=float,
        default=ApiSettings.retry_seconds,
        metavar="SECONDS",
    )

    for subparser in (run, daily):
        warehouse_group = subparser.add_argument_group(
            "warehouse",
            f"With {JDBC_URL_ENV_VAR} set, loads go to a table of that database, not to Parquet "
            f"under the home folder. {JDBC_USER_ENV_VAR} and {JDBC_PASSWORD_ENV_VAR} log in.",
        )
        warehouse_group.add_argument(
            "--table", default=Warehouse.table, help="name of the table"
        )
        warehouse_group.add_argument(
            "--table-options", default="", help="for example: sortkey(fecha)"
        )
    return parser


def _list(_arguments: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name:<24} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(arguments: argparse.Namespace) -> int:
    job = discover_jobs()[arguments.job]
    parameters = dict(_parse_parameter(job, setting) for setting in arguments.set)
    if "warehouse" in inspect.signature(job).parameters:
        parameters["warehouse"] = _build_warehouse(arguments)
    result = job(build_session(), arguments.data, **parameters)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()
    return 0


def _daily(arguments: argparse.Namespace) -> int:
    spark = build_session()
    workspace = Workspace(spark, arguments.data, arguments.home)
    measures = workspace.catalog.names
    warehouse = _build_warehouse(arguments)
    target = (
        warehouse.open(spark, measures)
        if warehouse
        else workspace.open_target(measures)
    )
    settings = ApiSettings(
        tokens=json.loads(os.environ.get(TOKENS_ENV_VAR, "{}")),
        allowance=arguments.allowance,
        pause_seconds=arguments.pause,
        retry_seconds=arguments.retry_after,
    )
    outcomes = load_day(
        arguments.date,
        workspace.feeds(),
        workspace.catalog,
        target,
        workspace.home,
        settings,
        workspace.last_run_id(),
    )
    outcome_counts = dict(outcomes.groupBy("outcome").count().collect())
    for outcome, n_runs in sorted(outcome_counts.items()):
        print(f"{outcome}: {n_runs}")
    return int(FAILED in outcome_counts)


def _build_warehouse(arguments: argparse.Namespace) -> Warehouse | None:
    if not (url := os.environ.get(JDBC_URL_ENV_VAR)):
        return None
    user, password = map(os.environ.get, (JDBC_USER_ENV_VAR, JDBC_PASSWORD_ENV_VAR))
    return Warehouse(url, arguments.table, user, password, arguments.table_options)


def _parse_parameter(job: Callable, setting: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE`` as an optional job parameter, cast to the type of its default."""
    name, _, raw_value = setting.partition("=")
    defaults = {
        parameter.name: parameter.default
        for parameter in inspect.signature(job).parameters.values()
        if isinstance(parameter.default, str | int | float | date | None)
    }
    if name not in defaults:
        raise SystemExit(
            f"{job.__name__} has no parameter {name!r}; it has {sorted(defaults)}"
        )
    default = defaults[name]
    if isinstance(default, date):
        return name, default.fromisoformat(raw_value)
    return name, raw_value if default is None else type(default)(raw_value)
