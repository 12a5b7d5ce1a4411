"""Expressions that route support commands to jobs, and keys to queues or handlers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from unstick.functions import codes


def selects_job(job: str) -> Column:
    """True if the command's option number selects `job`."""
    return F.expr(f"opcao = {codes.JOB_OPTIONS[job]}")


def command_job() -> Column:
    """Return the job selected by the command, or null for an unknown option."""
    return F.coalesce(*(F.when(selects_job(job), job) for job in codes.JOB_OPTIONS))


def is_by_key() -> Column:
    """True if the command has no support case. The case takes precedence when a key is also given."""
    return F.isnull("chamado")


def command_mode() -> Column:
    return F.when(is_by_key(), "by_key").otherwise("by_case")


def message_route(entity_type_column: str) -> Column:
    """Return the queue for an entity type, or null if it has none. Queues are named after their entity type."""
    entity_type = F.col(entity_type_column)
    return F.when(entity_type.isin(*codes.ENTITY_TYPES), entity_type)


def contract_route(
    origin_column: str, handlers: Iterable[str] = tuple(codes.CONTRACT_HANDLERS)
) -> Column:
    """Return the handler in `handlers` that serves the origin system, or null if none does."""
    origin = F.col(origin_column)
    return F.coalesce(
        *(
            F.when(origin.isin(*codes.CONTRACT_HANDLERS[name]), name)
            for name in handlers
        )
    )


def single_key_contract_route(origin_column: str, all_routes: bool = False) -> Column:
    """Return the handler for a single-key call. Only `SINGLE_KEY_HANDLER` is eligible unless `all_routes` is set."""
    return (
        contract_route(origin_column)
        if all_routes
        else contract_route(origin_column, [codes.SINGLE_KEY_HANDLER])
    )
