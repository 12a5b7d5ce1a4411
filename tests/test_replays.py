from datetime import date
from pathlib import Path

import pytest

from tests.support import cap, make_command, customer, establishment, listing, rows
from unstick import RunStore
from unstick.plans import replays
from unstick.plans.dispatch import (
    SupportCommand,
    dispatch_commands,
    rejected_calls,
    run_log,
)
from unstick.sources.schemas import BUREAU_OUTBOX, MESSAGE_OUTBOX, REJECTS, RUN_LOG

ORIGINS = ["TEP", "TICKETSHOP", "SIMULADOR", "SALESFORCE", "NGAT", "REPOM", None]


def test_replay_preserves_duplicate_rows_and_is_idempotent(spark, given, out_dir):
    input_dir = given(
        worklist=[listing(), listing(), listing(None, ""), listing(11, case="CASE-2")]
    )
    for _ in range(2):
        replays.messages_by_case(
            spark, input_dir, entity_type="CONTRATO", out_dir=out_dir, run_id="once"
        )
    sent_rows = rows(
        RunStore(spark, out_dir).read(MESSAGE_OUTBOX), "route", "origin", "entity_id"
    )
    assert sent_rows == [
        ("CONTRATO", None, None),
        ("CONTRATO", "TEP", 10),
        ("CONTRATO", "TEP", 10),
    ]
    assert len(list(Path(out_dir).glob("data/messages/*/*/route=CONTRATO"))) == 1


@pytest.mark.parametrize(
    ("entity_type", "case", "rejects"),
    [
        ("FATURA", "CASE-1", 1),
        (None, "CASE-1", 1),
        ("FATURA", "CASE-404", 0),
        ("FATURA", None, 0),
        ("CLIENTE", "", 0),
    ],
)
def test_unknown_entity_type_is_rejected_only_if_case_has_rows(
    spark, given, out_dir, entity_type, case, rejects
):
    input_dir = given(
        worklist=[listing(), listing(), listing(case=None), listing(case="")]
    )
    assert replays.messages_by_case(
        spark, input_dir, case=case, entity_type=entity_type, out_dir=out_dir
    ).isEmpty()
    rejected_rows = rows(RunStore(spark, out_dir).read(REJECTS), "job", "error_code")
    assert rejected_rows == [("messages_by_case", "CASE_NOT_FOUND")] * rejects


def test_contracts_by_case_skips_unknown_origins_silently(spark, given, out_dir):
    input_dir = given(
        worklist=[
            listing(contract_id, origin) for contract_id, origin in enumerate(ORIGINS)
        ]
    )
    outbox_df = replays.contracts_by_case(spark, input_dir, out_dir=out_dir)
    assert rows(outbox_df, "contract_id", "route") == list(
        enumerate(["TEP", "TEP", "CN", "CN", "NGAT"])
    )
    assert RunStore(spark, out_dir).read(REJECTS).isEmpty()


@pytest.mark.parametrize(
    ("all_routes", "routed"), [(False, {4}), (True, {0, 1, 2, 3, 4})]
)
def test_contracts_by_key_routes_or_rejects_each_command(
    spark, given, out_dir, all_routes, routed
):
    input_dir = given(
        support_commands=[
            make_command(command_id, 1, 10, origin)
            for command_id, origin in enumerate(ORIGINS)
        ]
    )
    outbox_df = replays.contracts_by_key(
        spark, input_dir, all_routes=all_routes, out_dir=out_dir
    )
    assert rows(outbox_df, "command_id") == [
        (command_id,) for command_id in sorted(routed)
    ]
    rejected_rows = rows(RunStore(spark, out_dir).read(REJECTS), "command_id")
    assert rejected_rows == [
        (command_id,) for command_id in range(len(ORIGINS)) if command_id not in routed
    ]


@pytest.fixture
def registrations():
    return {
        "staged_customers": [
            *(
                customer(sistema_origem="NGAT", request_id=request_id)
                for request_id in (5, 7, None)
            ),
            customer("P", tipo_inscr=1),
            customer("X", tipo_inscr=3),
            customer("Y", status_processamento="PROCESSADO"),
        ],
        "staged_establishments": [
            establishment(tipo_inscr=1, request_id=3, sistema_origem="REPOM")
        ],
        "worklist": [listing(), listing()],
    }


def test_bureau_by_case_sends_and_logs_full_payload(
    spark, given, out_dir, registrations
):
    assert rows(
        replays.bureau_by_case(spark, given(**registrations), out_dir=out_dir)
    ) == [
        ("customer_cnpj", "ERP", "STAGING-CUSTOMERS", 1, "C", "CNPJ", "A", 1, None, 7),
        (
            "customer_cpf",
            "ERP",
            "STAGING-CUSTOMERS",
            1,
            "C",
            "CPF",
            "P",
            1,
            date(1969, 10, 29),
            None,
        ),
        ("establishment", "ERP", "STAGING-CUSTOMERS", 1, "C", "CNPJ", "A", 1, None, 3),
    ]
    assert rows(RunStore(spark, out_dir).read(RUN_LOG), "job", "message") == [
        ("bureau_by_case", "R_CURSOR_C_CNPJ.REQUEST: 7"),
        ("bureau_by_case", "R_CURSOR_C_CPF.REQUEST: "),
        ("bureau_by_case", "R_CURSOR_ESTAB.REQUEST: 3"),
    ]


@pytest.mark.parametrize(
    ("call", "routes"),
    [
        (SupportCommand("bureau", 10, "TEP"), ["customer_cpf"]),
        (SupportCommand("bureau", 10, None), []),
        (
            SupportCommand("bureau", 99, "TEP", case="CASE-1"),
            ["customer_cnpj", "customer_cpf", "establishment"],
        ),
        (SupportCommand("messages", 10, "TEP", "CLIENTE", case=""), ["CLIENTE"]),
    ],
)
def test_single_command_is_dispatched_to_expected_routes(
    spark, given, registrations, call, routes
):
    assert rows(
        dispatch_commands(spark, given(**registrations), call=call), "route"
    ) == [(route,) for route in routes]


def test_failed_command_does_not_block_other_commands(
    spark, given, out_dir, registrations
):
    commands = [
        make_command(1, 0, 10, "TEP", "FATURA"),
        make_command(2, 3, 10, "TEP", "FATURA"),
        make_command(3, None, case="CASE-1"),
        make_command(4, 1, 99, "NGAT", case="CASE-1"),
        make_command(5, 2, 10, "NGAT", case=""),
        make_command(6, 2, 10, "NGAT"),
    ]
    sent_df = dispatch_commands(
        spark, given(support_commands=commands, **registrations), out_dir=out_dir
    )
    assert rows(sent_df, "command_id", "route") == [
        (4, "TEP"),
        (4, "TEP"),
        (5, "customer_cnpj"),
        (6, "customer_cnpj"),
    ]
    store = RunStore(spark, out_dir)
    assert rows(store.read(REJECTS), "command_id", "job") == [(1, "messages_by_key")]
    assert rows(store.read(RUN_LOG), "command_id", "job") == [
        (5, "bureau_by_key"),
        (6, "bureau_by_key"),
    ]
    assert (
        rows(store.read(BUREAU_OUTBOX), "system_source", "third_party_type")
        == [("ERP", "CNPJ")] * 2
    )


def test_sweeps_log_empty_backlog_only_if_cap_lookup_succeeds(spark, given):
    jobs = ["sweep_customer_cnpj", "sweep_customer_cpf", "sweep_establishment"]
    assert rows(run_log(spark, given(worklist=[cap(0)]))) == [
        (None, job, "gate", "0") for job in jobs
    ]

    duplicate_caps_dir = given(worklist=[cap(5), cap(5)])
    assert run_log(spark, duplicate_caps_dir).isEmpty()
    assert rows(rejected_calls(spark, duplicate_caps_dir), "job", "error_code") == [
        (job, "TOO_MANY_ROWS") for job in jobs
    ]
