"""Command-line interface: `python -m unstick <job> <input folder> [options]`.

Each job's options are generated from its function's keyword arguments, so the two stay in sync. The only command
that takes no input folder is `deliver <output folder>`, which delivers the outboxes that jobs have published.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Iterator, Sequence
from datetime import date, datetime
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from unstick.catalog import Job, get_all_jobs
from unstick.functions import codes
from unstick.functions.policy import RetryPolicy
from unstick.plans.delivery import (
    build_default_endpoints,
    deliver,
    build_folder_endpoints,
)
from unstick.plans.dispatch import SupportCommand
from unstick.session import build_session
from unstick.sources.runs import RunStore
from unstick.sources.schemas import OUTBOXES
from unstick.sources.tables import Tables
from unstick.sources.updates import with_published_updates

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}

# These options and all date options are required because their library defaults are only suitable for examples.
_REQUIRED_OPTIONS = {"case", "out_dir"}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result_df = run_job(build_session(), args)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="unstick", description="Replay and retry stuck registrations."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("input", help="the folder that holds <table>.parquet")
        subparser.add_argument(
            "--updates-from",
            metavar="DIR",
            help="add the updates that jobs published there",
        )
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help="write the result to this new folder, not the screen",
        )
        for option, option_type in _iter_job_options(job):
            _add_option(subparser, option, option_type)
    subparser = subparsers.add_parser(
        "deliver", help="Deliver the published outboxes, without running any job."
    )
    subparser.add_argument("out_dir", help="the folder that jobs published in")
    subparser.add_argument(
        "--outbox", action="append", choices=[outbox.name for outbox in OUTBOXES]
    )
    subparser.add_argument(
        "--to",
        metavar="DIR",
        help="where to drop the rows; by default <out_dir>/delivered",
    )
    subparser.add_argument(
        "--save",
        metavar="DIR",
        help="write the receipts to this new folder, not the screen",
    )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.job == "deliver":
        store = RunStore(spark, args.out_dir)
        endpoints = (
            build_folder_endpoints(args.to)
            if args.to
            else build_default_endpoints(store)
        )
        return deliver(
            store, {name: endpoints[name] for name in args.outbox or endpoints}
        )
    job = get_all_jobs()[args.job]
    tables = Tables(spark, args.input)
    if args.updates_from:
        tables = with_published_updates(tables, RunStore(spark, args.updates_from))
    kwargs = {
        option: _get_option_value(args, option, option_type)
        for option, option_type in _iter_job_options(job)
    }
    return job(
        spark,
        tables,
        **{option: value for option, value in kwargs.items() if value is not None},
    )


def _iter_job_options(job: Job) -> Iterator[tuple[str, type]]:
    """Yield (name, type) for each of a job's keyword arguments that can be set from the command line."""
    hints = get_type_hints(job)
    if "options" in hints:
        hints |= get_type_hints(get_args(hints.pop("options"))[0])
    for name, hint in hints.items():
        option_type = next(iter(get_args(hint)), hint)
        if name != "source" and option_type in (
            *_PARSERS,
            bool,
            RetryPolicy,
            SupportCommand,
        ):
            yield name, option_type


def _add_option(
    parser: argparse.ArgumentParser, option: str, option_type: type
) -> None:
    flag = f"--{option.replace('_', '-')}"
    if option_type is RetryPolicy:
        parser.add_argument(
            "--clock", type=datetime.fromisoformat, help="the run clock; by default now"
        )
        parser.add_argument("--lookback-days", type=int, default=codes.LOOKBACK_DAYS)
        parser.add_argument("--excluded-source", default=codes.EXCLUDED_SOURCE)
    elif option_type is SupportCommand:
        call_group = parser.add_argument_group(
            "a single call, in place of the command table"
        )
        call_group.add_argument(flag, choices=list(codes.JOB_OPTIONS))
        call_group.add_argument("--case")
        call_group.add_argument("--entity-id", type=int)
        call_group.add_argument("--origin")
        call_group.add_argument("--entity-type")
    elif option_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag,
            type=_PARSERS[option_type],
            required=option in _REQUIRED_OPTIONS or option_type is date,
        )


def _get_option_value(args: argparse.Namespace, option: str, option_type: type) -> Any:
    if option_type is RetryPolicy:
        now = args.clock or datetime.now().replace(microsecond=0)
        return RetryPolicy(now, args.lookback_days, args.excluded_source)
    if option_type is SupportCommand:
        command_args = (args.entity_id, args.origin, args.entity_type, args.case)
        if not args.call and any(arg is not None for arg in command_args):
            raise ValueError(
                "a case or key needs --call; without it, every command in the table would run"
            )
        return SupportCommand(args.call, *command_args) if args.call else None
    return getattr(args, option)
