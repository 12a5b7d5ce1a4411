"""Build the outputs of support commands: queue messages, contract handler calls and bureau requests.

A "key" is an (`entity_id`, `origin`) pair. A by-key command specifies a single key; a by-case command uses
all worklist keys for its case, which is identified by `case_tag`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unstick.functions import codes
from unstick.functions.branches import replay_branch, request_log_message
from unstick.functions.predicates import all_not_null
from unstick.functions.routing import (
    command_job,
    command_mode,
    contract_route,
    is_by_key,
    message_route,
    selects_job,
    single_key_contract_route,
)
from unstick.operators.joins import many_to_many_join, lookup
from unstick.sources.workspace import materialize

# Selection criteria of a bureau command. Commands with identical criteria share one selection.
SELECTION = ("case_tag", "key_id", "key_origin")


def get_worklist_keys(worklist: DataFrame) -> DataFrame:
    """Return the keys of every case, including duplicates."""
    return worklist.filter("comentario IS NOT NULL").selectExpr(
        "comentario AS case_tag", "sistema_pedido AS origin", "valor1 AS entity_id"
    )


def get_single_keys(commands: DataFrame) -> DataFrame:
    """Return the key of each by-key command, with its `command_id` and `tipo`."""
    return commands.filter(is_by_key()).selectExpr(
        "command_id",
        "tipo",
        "chamado AS case_tag",
        "origem AS origin",
        "correlation AS entity_id",
    )


def get_command_keys(commands: DataFrame, worklist: DataFrame) -> DataFrame:
    """Return the keys of both by-key and by-case commands."""
    by_case = commands.selectExpr("command_id", "tipo", "chamado AS case_tag")
    return get_single_keys(commands).unionByName(
        many_to_many_join(get_worklist_keys(worklist), by_case, ["case_tag"])
    )


def route_messages(keys: DataFrame) -> DataFrame:
    """Return one message per key whose `tipo` maps to a queue."""
    return keys.withColumn("route", message_route("tipo")).filter("route IS NOT NULL")


def route_contracts(keys: DataFrame, all_routes: bool = False) -> DataFrame:
    """Return one handler call per key whose origin has a handler for its mode (by key or by case)."""
    single_key_route = single_key_contract_route("origin", all_routes)
    return (
        keys.withColumn(
            "route",
            F.when(F.isnull("case_tag"), single_key_route).otherwise(
                contract_route("origin")
            ),
        )
        .filter("route IS NOT NULL")
        .withColumnRenamed("entity_id", "contract_id")
    )


def deduplicate_requests(df: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate by `group_cols`, branch, tax number and organisation, keeping the highest request id."""
    return df.groupBy(*group_cols, "branch", "third_party_number", "org_id").agg(
        F.max("request_id").alias("request_id")
    )


def filter_replayable(pending: DataFrame) -> DataFrame:
    """Add `branch` to pending registrations, dropping customers of unknown type, which have no branch."""
    return (
        pending.withColumn("branch", replay_branch())
        .filter("branch IS NOT NULL")
        .withColumnRenamed("cnpj", "third_party_number")
    )


def filter_by_listed_ids(registrations: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep registrations whose `entity_id` appears in `keys`, regardless of origin."""
    return lookup(
        registrations, keys.select("entity_id").distinct(), ["entity_id"], "semi"
    )


def build_list_requests(
    pending: DataFrame, id_lists: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build bureau requests for multiple id lists at once.

    `id_lists` has one row per list (identified by `group_cols`) and `entity_id`. If it has a `key_origin` column,
    non-null values must match the registration's origin. Registrations are filtered and deduplicated before
    the join, so duplicates of an id do not fan out across the lists that contain it.
    """
    candidates = deduplicate_requests(
        filter_by_listed_ids(filter_replayable(pending), id_lists),
        "entity_id",
        "sistema_origem",
    )
    matched = lookup(candidates, id_lists, ["entity_id"], "inner")
    if "key_origin" in id_lists.columns:
        matched = matched.filter("key_origin IS NULL OR key_origin = sistema_origem")
    return deduplicate_requests(matched, *group_cols)


def selection_columns() -> list[Column]:
    """Return a command's `SELECTION` columns: its case if set, otherwise its key."""
    return [
        F.expr("chamado AS case_tag"),
        F.expr("if(chamado IS NULL, correlation, NULL) AS key_id"),
        F.expr("if(chamado IS NULL, origem, NULL) AS key_origin"),
    ]


def build_selection_requests(
    commands: DataFrame, pending: DataFrame, worklist: DataFrame | None
) -> DataFrame:
    """Build bureau requests for each distinct `SELECTION`. By-key commands do not require a worklist."""
    selections = commands.select(*selection_columns())
    id_lists = selections.filter(all_not_null("key_id", "key_origin")).withColumn(
        "entity_id", F.col("key_id")
    )
    if worklist is None:
        return build_list_requests(pending, id_lists.distinct(), SELECTION)
    case_keys = lookup(
        get_worklist_keys(worklist),
        selections.select("case_tag").distinct(),
        ["case_tag"],
        "semi",
    )
    id_lists = id_lists.unionByName(case_keys.drop("origin"), allowMissingColumns=True)
    return build_list_requests(pending, materialize(id_lists.distinct()), SELECTION)


def build_command_requests(
    commands: DataFrame, pending: DataFrame, worklist: DataFrame | None = None
) -> DataFrame:
    """Build bureau requests for each command. Requests are never deduplicated across commands."""
    selections = commands.select("command_id", *selection_columns()).filter(
        all_not_null("case_tag") | all_not_null(*SELECTION[1:])
    )
    requests = build_selection_requests(commands, pending, worklist)
    return many_to_many_join(requests, selections, SELECTION, nulls_match=True).drop(
        "key_id", "key_origin"
    )


def build_request_log(requests: DataFrame) -> DataFrame:
    """Build one log line per replayed bureau request."""
    return requests.withColumn("message", request_log_message()).selectExpr(
        "command_id",
        "if(case_tag IS NULL, 'bureau_by_key', 'bureau_by_case') AS job",
        "'request' AS kind",
        "message",
    )


def is_unroutable(all_routes: bool = False) -> Column:
    """True if routing fails on the command's first key. By-case contract commands skip unknown origins instead."""
    no_queue = selects_job("messages") & message_route("tipo").isNull()
    no_handler = single_key_contract_route("origem", all_routes).isNull()
    return no_queue | (selects_job("contracts") & is_by_key() & no_handler)


def build_route_rejects(
    commands: DataFrame, worklist: DataFrame | None = None, all_routes: bool = False
) -> DataFrame:
    """Build one reject per command that has a key but no route. By-key commands do not require a worklist."""
    unroutable = commands.filter(is_unroutable(all_routes))
    failed = unroutable.filter(is_by_key())
    if worklist is not None:
        cases = worklist.selectExpr("comentario AS chamado").distinct()
        failed = failed.unionByName(lookup(unroutable, cases, ["chamado"], "semi"))
    detail = F.when(
        selects_job("messages"), F.format_string("no queue for entity type %s", "tipo")
    ).otherwise(
        F.format_string("no single-key contract handler for origin %s", "origem")
    )
    return _build_rejects(failed, codes.ERROR_NO_ROUTE, detail)


def split_invalid_id_commands(
    commands: DataFrame, listings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return (valid commands, rejects), with one reject per command that uses an invalid id in `Tables.listings`.

    Routing errors take precedence, and contract commands never parse the ids of origins they skip.
    """
    invalid_ids_by_case = (
        listings.filter(all_not_null("unreadable_id"))
        .groupBy(F.col("comentario").alias("chamado"))
        .agg(
            F.min("unreadable_id").alias("any_id"),
            F.min(
                F.when(
                    contract_route("sistema_pedido").isNotNull(), F.col("unreadable_id")
                )
            ).alias("routed_id"),
        )
    )
    invalid_id = F.when(selects_job("contracts"), F.col("routed_id")).when(
        command_job().isNotNull() & ~is_unroutable(), F.col("any_id")
    )
    joined = lookup(commands, invalid_ids_by_case, ["chamado"])
    detail = F.format_string("the case lists the unreadable id '%s'", invalid_id)
    rejects = _build_rejects(
        joined.filter(invalid_id.isNotNull()), codes.ERROR_INVALID_ID, detail
    )
    return joined.filter(invalid_id.isNull()).select(*commands.columns), rejects


def job_name() -> Column:
    """Combine a command's job and mode into one name, such as `bureau_by_case`."""
    return F.concat_ws("_", command_job(), command_mode()).alias("job")


def _build_rejects(commands: DataFrame, error_code: str, detail: Column) -> DataFrame:
    return commands.select(
        "command_id",
        job_name(),
        F.lit(error_code).alias("error_code"),
        detail.alias("detail"),
    )
