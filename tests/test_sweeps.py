from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    RUN_TIME,
    PENDING,
    at,
    row_counts,
    cap,
    customer,
    establishment,
    request,
    rows,
)
from unstick import RetryPolicy, RunStore, Tables
from unstick.functions.branches import (
    BRANCHES,
    CUSTOMER_BRANCHES,
    CUSTOMER_CNPJ,
    ESTABLISHMENT,
)
from unstick.operators import ordered
from unstick.operators.stamps import apply_stamps
from unstick.plans import sweep_run, sweeps
from unstick.plans.sweep_run import Sweep
from unstick.plans.sweeps import run_sweeps
from unstick.reports.queues import sweep_cap
from unstick.sources.runs import ConcurrentRunError
from unstick.sources.schemas import (
    BUREAU_OUTBOX,
    CUSTOMERS,
    ESTABLISHMENTS,
    REJECTS,
    RUN_LOG,
    STAMPED_IDS,
)
from unstick.sources.updates import with_published_updates
from unstick.stages.sweep_stages import join_backlog

POLICY = RetryPolicy(RUN_TIME)

# Rule -> (request overrides, customer overrides, expected (entity id, request id) pairs sent, expected gate count).
SWEEP_TEST_CASES = {
    "an unanswered request is resent": ([{}], [{}], [(10, 1)], 1),
    "the look-back starts at midnight": ([{"date": "01-24 00:00"}], [{}], [(10, 1)], 1),
    "an older request is left": ([{"date": "01-23 23:59:59"}], [{}], [], 0),
    "a future request counts": ([{"date": "02-02 09:00"}], [{}], [(10, 1)], 1),
    "an empty status is no answer": ([{"status_higienizacao": ""}], [{}], [(10, 1)], 1),
    "a lone space is an answer": ([{"status_receita_federal": " "}], [{}], [], 0),
    "a newer answer hides": (
        [{}, {"date": "01-30 10:00", "status_higienizacao": "OK"}],
        [{}],
        [],
        0,
    ),
    "a newer excluded request hides": (
        [{}, {"date": "01-30 10:00", "subsystem_source": "REPOM"}],
        [{}],
        [],
        1,
    ),
    "a tied answer does not hide": (
        [{}, {"request_id": 2, "status_higienizacao": "OK"}],
        [{}],
        [(10, 1)],
        1,
    ),
    "of tied requests the highest goes": ([{}, {"request_id": 2}], [{}], [(10, 2)], 2),
    "a request without an id goes": ([{"request_id": None}], [{}], [(10, None)], 1),
    "a missing sender passes only the gate": (
        [{"subsystem_source": None}],
        [{}],
        [],
        1,
    ),
    "yesterday's stamp is due": (
        [{}],
        [{"program_update_date": at("01-30 23:59:59")}],
        [(10, 1)],
        1,
    ),
    "an older stamp never is": (
        [{}],
        [{"program_update_date": at("01-29 23:59:59")}],
        [],
        0,
    ),
    "each origin has a survivor": (
        [{}],
        [{}, {"entity_id": 11}, {"entity_id": 9, "sistema_origem": "NGAT"}],
        [(9, 1), (11, 1)],
        2,
    ),
    "a stale survivor hides": (
        [{}],
        [{}, {"entity_id": 11, "last_update_date": at("01-01 00:00")}],
        [],
        1,
    ),
    "an undated id is no survivor": (
        [{}],
        [{}, {"entity_id": 11, "last_update_date": None}],
        [(10, 1)],
        1,
    ),
    "every row of the survivor goes": ([{}], [{}, {}, {"org_id": 2}], [(10, 1)] * 3, 3),
}


def test_sweep_rules(spark, given):
    """Check all rules in one dataset. Each rule uses its name as the tax number and its own range of 100 ids."""
    tracking, customers = [], []
    for rule_index, (rule, (request_overrides, customer_overrides, _, _)) in enumerate(
        SWEEP_TEST_CASES.items()
    ):
        tracking += [request(rule, **overrides) for overrides in request_overrides]
        for overrides in customer_overrides:
            row = customer(rule, **overrides)
            customers.append(
                {**row, "cliente_id": 100 * rule_index + row["cliente_id"]}
            )
    input_dir = given(
        request_tracking=tracking, staged_customers=customers, worklist=[cap(100)]
    )

    sent = rows(
        sweeps.sweep_customer_cnpj(spark, input_dir),
        "third_party_number",
        "entity_id",
        "request_id",
    )
    pair_counts = rows(join_backlog(spark, input_dir), "third_party_number", "pairs")
    for rule, (_, _, expected, gate_count) in SWEEP_TEST_CASES.items():
        assert [
            (entity_id % 100, req_id)
            for tax_id, entity_id, req_id in sent
            if tax_id == rule
        ] == expected, rule
        assert (
            sum(count for tax_id, count in pair_counts if tax_id == rule) == gate_count
        ), rule


def reference_cnpj_sweep(tracking, customers, max_sends):
    """Run the CNPJ sweep row by row in plain Python and return the requests sent.

    Updates `program_update_date` in `customers` after each send, so later selections see earlier updates.
    """
    week_ago = at("01-24 00:00")
    yesterday = RUN_TIME.date() - timedelta(days=1)

    def is_due(row):
        return (
            row["program_update_date"] is None
            or row["program_update_date"].date() == yesterday
        )

    def has_max_id_in_group(row):
        group_keys = ("status_processamento", "sistema_origem", "cnpj")
        group = [
            other
            for other in customers
            if all(other[key] == row[key] for key in group_keys)
        ]
        ids = [
            other["cliente_id"]
            for other in group
            if other["last_update_date"] and other["cliente_id"] is not None
        ]
        return bool(ids) and row["cliente_id"] == max(ids)

    dated = [
        row for row in tracking if row["third_party_number"] and row["request_date"]
    ]
    latest = {
        row["third_party_number"]: row["request_date"]
        for row in sorted(dated, key=lambda r: r["request_date"])
    }
    sent = []
    for date, tax_id in sorted(
        (date, tax_id) for tax_id, date in latest.items() if date >= week_ago
    ):
        open_ids = [
            row["request_id"]
            for row in dated
            if (row["request_date"], row["third_party_number"], row["third_party_type"])
            == (date, tax_id, "CNPJ")
            and row["subsystem_source"] not in (None, "", "REPOM")
            and not (row["status_higienizacao"] or row["status_receita_federal"])
        ]
        matches = [
            row
            for row in customers
            if open_ids
            and (row["cnpj"], row["status_processamento"], row["tipo_inscr"])
            == (tax_id, PENDING, 2)
            and row["sistema_origem"] not in (None, "", "REPOM")
            and (row["last_update_date"] or datetime.min) >= week_ago
            and is_due(row)
            and has_max_id_in_group(row)
        ]
        matches.sort(
            key=lambda row: (row["cliente_id"], row["org_id"] is None, row["org_id"])
        )
        request_id = max(
            (value for value in open_ids if value is not None), default=None
        )
        for match in matches[: max_sends - len(sent)]:
            sent.append((match["cliente_id"], match["org_id"], tax_id, request_id))
            for row in customers:
                if row["cliente_id"] == match["cliente_id"] and is_due(row):
                    row["program_update_date"] = RUN_TIME
    return sent


@pytest.mark.parametrize(("seed", "max_sends"), [(2, 1), (3, 3), (4, 1000)])
def test_sweep_until_drained_matches_repeated_reference_sweeps(
    spark, given, out_dir, seed, max_sends
):
    tables = {**generate_edge_case_tables(seed), "worklist": [cap(max_sends)]}
    result_df = sweeps.sweep_until_drained(spark, given(**tables), out_dir=out_dir)

    customers, runs = tables["staged_customers"], []
    while sent := reference_cnpj_sweep(
        tables["request_tracking"], customers, max_sends
    ):
        runs.append(sent)
    assert runs
    expected = Counter(
        (run_number, *row)
        for run_number, run in enumerate(runs, start=1)
        for row in run
    )
    assert row_counts(result_df.drop("branch")) == expected
    snapshot_df = RunStore(spark, out_dir).latest(CUSTOMERS)
    expected_timestamps = Counter(
        (row["cliente_id"], row["program_update_date"]) for row in customers
    )
    assert (
        row_counts(snapshot_df, "cliente_id", "program_update_date")
        == expected_timestamps
    )
    assert len(list(Path(out_dir).glob("data/bureau/*/*/run_number=*"))) == len(runs)


def test_id_is_sent_for_first_tax_number_and_all_due_rows_are_timestamped(spark, given):
    stale_time = at("01-20 08:00")
    input_dir = given(
        request_tracking=[request("A", 1), request("B", 2, "01-30 10:00")],
        staged_customers=[
            customer("A"),
            customer("B", sistema_origem="NGAT"),
            customer("C", status_processamento="PROCESSADO"),
            customer("D", program_update_date=stale_time),
            customer("E", entity_id=None),
        ],
        worklist=[cap(100)],
    )
    sweep = run_sweeps(spark, input_dir, [CUSTOMER_CNPJ])
    snapshot_df = sweep.snapshot(CUSTOMERS)
    assert rows(sweep.requests(), "entity_id", "request_id") == [(10, 1)]
    timestamps = dict(rows(snapshot_df, "cnpj", "program_update_date"))
    assert timestamps == {
        "A": RUN_TIME,
        "B": RUN_TIME,
        "C": RUN_TIME,
        "D": stale_time,
        "E": None,
    }
    assert rows(sweep.run.read(STAMPED_IDS)) == [("CLIENTE", 10, 3, RUN_TIME)]

    later_policy = POLICY.at(RUN_TIME + timedelta(hours=1))
    reapplied_df = apply_stamps(snapshot_df, CUSTOMERS, sweep.requests(), later_policy)
    assert row_counts(reapplied_df.drop("just_stamped")) == row_counts(snapshot_df)
    assert reapplied_df.filter("just_stamped").isEmpty()


def test_table_without_resends_gets_no_new_snapshot(spark, given):
    staged = {
        "staged_customers": [customer()],
        "staged_establishments": [establishment("B")],
    }
    sweep = run_sweeps(
        spark, given(request_tracking=[request()], worklist=[cap(5)], **staged)
    )
    assert sweep.run.parts(CUSTOMERS) and not sweep.run.parts(ESTABLISHMENTS)
    assert rows(sweep.snapshot(ESTABLISHMENTS), "cnpj", "program_update_date") == [
        ("B", None)
    ]


@pytest.fixture
def backlog(given):
    """Write three CNPJ customers, a CPF customer and an establishment, with a send cap of 1.5.

    The CPF customer shares its id with the CNPJ customer that has the oldest request.
    """
    return given(
        request_tracking=[
            request("C", 1, "01-25 10:00"),
            request("A", 2),
            request("B", 3),
            request("P", 4, third_party_type="CPF"),
        ],
        staged_customers=[
            customer("A", 10),
            customer("B", 11),
            customer("C", 12),
            customer("P", 12, tipo_inscr=1),
        ],
        staged_establishments=[establishment("A", 12)],
        worklist=[cap(1.5)],
    )


FIRST_DAY_RESENDS = [
    ("customer_cnpj", 10),
    ("customer_cnpj", 12),
    ("establishment", 12),
]


def test_second_run_on_updated_tables_sends_rows_deferred_by_cap(
    spark, backlog, out_dir
):
    first_sweep = run_sweeps(spark, backlog, out_dir=out_dir)
    assert rows(first_sweep.requests(), "branch", "entity_id") == FIRST_DAY_RESENDS
    assert rows(first_sweep.run.read(RUN_LOG)) == [
        (None, "sweep_customer_cpf", "gate", "0")
    ]

    updated_tables = with_published_updates(
        Tables(spark, backlog), RunStore(spark, out_dir)
    )
    assert rows(
        sweeps.daily_sweep_run(spark, updated_tables), "branch", "entity_id"
    ) == [("customer_cnpj", 11)]


def test_cap_above_top_k_limit_selects_same_rows(spark, backlog, monkeypatch):
    monkeypatch.setattr(ordered, "TOP_K_LIMIT", 0)
    assert rows(sweeps.sweep_customer_cnpj(spark, backlog), "entity_id") == [
        (10,),
        (12,),
    ]


@pytest.mark.parametrize(
    ("values", "max_sends", "error_code"),
    [
        ([1.0000000001], 2, None),
        ([-0.5], 0, None),
        (["9" * 28 + ".5"], 10**28, None),
        ([], 0, "NO_DATA_FOUND"),
        ([25, 25], 0, "TOO_MANY_ROWS"),
    ],
)
def test_cap_setting(spark, given, values, max_sends, error_code):
    cap_df = sweep_cap(spark, given(worklist=map(cap, values)))
    assert rows(cap_df, "cap_rows", "max_sends", "error_code") == [
        (len(values), max_sends, error_code)
    ]


@pytest.mark.parametrize(
    ("values", "rejects"),
    [([], ["NO_DATA_FOUND"]), ([25, 25], ["TOO_MANY_ROWS"]), ([0], [])],
)
def test_invalid_or_zero_cap_prevents_sends_and_updates(spark, given, values, rejects):
    input_dir = given(
        request_tracking=[request()],
        staged_customers=[customer()],
        worklist=map(cap, values),
    )
    sweep = run_sweeps(spark, input_dir, [CUSTOMER_CNPJ])
    assert sweep.requests().isEmpty()
    assert rows(sweep.snapshot(CUSTOMERS), "program_update_date") == [(None,)]
    assert rows(sweep.run.read(REJECTS), "job", "error_code") == [
        ("sweep_customer_cnpj", code) for code in rejects
    ]


@pytest.mark.parametrize(
    ("deduplicate", "expected"), [(False, [(10,), (11,)]), (True, [(11,)])]
)
def test_establishments_sharing_tax_number_are_all_sent_unless_deduplicated(
    spark, given, deduplicate, expected
):
    input_dir = given(
        request_tracking=[request()],
        staged_establishments=[establishment(), establishment(entity_id=11)],
    )
    sent_df = sweeps.sweep_establishment(
        spark, input_dir, deduplicate_establishments=deduplicate, max_sends=10**30
    )
    assert rows(sent_df, "entity_id") == expected


def test_skips_establishments_with_missing_or_excluded_origin(spark, given):
    staged = [
        establishment(entity_id=n, sistema_origem=origin)
        for n, origin in enumerate(["", None, "REPOM", " "])
    ]
    input_dir = given(
        request_tracking=[request()], staged_establishments=staged, worklist=[cap(9)]
    )
    assert rows(sweeps.sweep_establishment(spark, input_dir), "entity_id") == [(3,)]


def test_establishment_gate_blocks_sweep_when_highest_id_is_processed(spark, given):
    processed = establishment(entity_id=11, status_processamento="PROCESSADO")
    source = given(
        request_tracking=[request()],
        staged_establishments=[establishment(), processed],
        worklist=[cap(9)],
    )
    sweep = run_sweeps(spark, source, [ESTABLISHMENT])
    assert sweep.requests().isEmpty()
    assert rows(sweep.run.read(RUN_LOG)) == [(None, "sweep_establishment", "gate", "0")]


def test_restart_publishes_requests_saved_by_first_attempt(
    spark, given, backlog, out_dir
):
    store = RunStore(spark, out_dir)
    Sweep(Tables(spark, backlog), store.run("day"), POLICY, BRANCHES).save_requests()
    assert store.read(BUREAU_OUTBOX).isEmpty() and store.latest(CUSTOMERS) is None

    # Restart on the next day, with the request history and the cap removed from the input.
    original = Tables(spark, backlog)
    changed = Tables(
        spark,
        given(),
        **{table.name: original.stored(table) for table in (CUSTOMERS, ESTABLISHMENTS)},
    )
    options = {
        "policy": POLICY.at(RUN_TIME + timedelta(days=1)),
        "out_dir": out_dir,
        "run_id": "day",
    }
    run_sweeps(spark, changed, **options)
    files = sorted(Path(out_dir).rglob("*"))
    run_sweeps(spark, changed, **options)

    assert sorted(Path(out_dir).rglob("*")) == files
    assert rows(store.read(BUREAU_OUTBOX), "branch", "entity_id") == FIRST_DAY_RESENDS
    timestamps = rows(store.latest(CUSTOMERS), "cliente_id", "program_update_date")
    assert timestamps == [(10, RUN_TIME), (11, None), (12, RUN_TIME), (12, RUN_TIME)]


def test_interrupted_run_cannot_resume_after_another_run_sent_its_requests(
    spark, backlog, out_dir
):
    store = RunStore(spark, out_dir)
    Sweep(
        Tables(spark, backlog), store.run("stopped"), POLICY, [ESTABLISHMENT]
    ).save_requests()
    sweeps.sweep_establishment(spark, backlog, out_dir=out_dir, run_id="replacement")
    with pytest.raises(ConcurrentRunError, match="replacement"):
        sweeps.sweep_establishment(spark, backlog, out_dir=out_dir, run_id="stopped")
    assert store.read(BUREAU_OUTBOX).count() == 1


def test_restart_between_sweeps_skips_completed_sweep(
    spark, backlog, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(sweep_run, "sent_ids", lambda *_: 1 / 0)
        run_sweeps(spark, backlog, CUSTOMER_BRANCHES, out_dir=out_dir, run_id="day")

    sweep = run_sweeps(spark, backlog, CUSTOMER_BRANCHES, out_dir=out_dir, run_id="day")
    assert rows(sweep.requests(), "branch", "entity_id") == FIRST_DAY_RESENDS[:2]
    assert (
        len(list(Path(out_dir).glob("data/bureau/*/attempt=*/branch=customer_cnpj")))
        == 1
    )


def test_consecutive_days_resume_from_first_incomplete_day(spark, backlog, out_dir):
    sweeps.sweep_consecutive_days(spark, backlog, days=1, out_dir=out_dir)
    first_day_files = sorted(Path(out_dir).glob("data/*/run_id=sweep-2024-01-31/*"))
    sent_df = sweeps.sweep_consecutive_days(spark, backlog, days=2, out_dir=out_dir)

    assert (
        sorted(Path(out_dir).glob("data/*/run_id=sweep-2024-01-31/*"))
        == first_day_files
    )
    days = [RUN_TIME.date(), RUN_TIME.date() + timedelta(days=1)]
    assert rows(sent_df, "run_day", "branch", "entity_id") == [
        (day, *row) for day in days for row in FIRST_DAY_RESENDS
    ]


def test_policy_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="time zone"):
        RetryPolicy(RUN_TIME.replace(tzinfo=timezone.utc))
