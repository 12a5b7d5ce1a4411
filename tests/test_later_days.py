"""Check that incremental runs on an existing output directory pick up new input and preserve published results."""

from datetime import date
from pathlib import Path

from tests.support import (
    RUN_TIME,
    answer,
    at,
    row_counts,
    cap,
    change,
    make_command,
    customer,
    establishment,
    listing,
    request,
    rows,
)
from unstick import RetryPolicy, RunStore, Tables
from unstick.plans import intake
from unstick.plans.casework import replay_uploaded_cases
from unstick.plans.cycle import refresh_and_sweep
from unstick.plans.history import (
    merge_bureau_answers,
    record_resends,
    store_tracking_by_day,
)
from unstick.plans.replays import messages_by_case
from unstick.plans.sweeps import daily_sweep_run
from unstick.sources.history import HistoryStore
from unstick.sources.schemas import (
    CUSTOMERS,
    QUARANTINED_ANSWERS,
    STAGED_TABLES,
    TRACKING,
    WORKLIST,
)
from unstick.sources.updates import with_published_updates


def updated(spark, input_dir, out_dir):
    return with_published_updates(Tables(spark, input_dir), RunStore(spark, out_dir))


def test_daily_runs_pick_up_new_requests_registrations_and_caps(spark, given, out_dir):
    def run_day(run_time, max_sends, **extra_tables):
        input_dir = given(**inputs, worklist=[cap(max_sends)], **extra_tables)
        sent_df = refresh_and_sweep(
            spark, input_dir, policy=RetryPolicy(at(run_time)), out_dir=out_dir
        )
        return input_dir, [entity_id for (entity_id,) in rows(sent_df, "entity_id")]

    def add_input_rows(number, record_id, request_date):
        inputs["request_tracking"].append(request(number, record_id, request_date))
        inputs["staged_customers"].append(customer(number, record_id))
        inputs["staged_establishments"].append(establishment(number, 100 + record_id))

    inputs = {
        "request_tracking": [request("FED", 9, "01-30")],
        "staged_customers": [],
        "staged_establishments": [],
    }
    add_input_rows("A", 1, "01-29")
    assert run_day(
        "01-31 12:00", 1, customer_feed=[change(1, "01-30", number="FED", entity_id=9)]
    )[1] == [1, 101]

    add_input_rows("B", 2, "01-31 15:00")
    assert run_day("02-01 12:00", 3)[1] == [1, 2, 9, 101, 102]

    add_input_rows("C", 3, "02-01 09:00")
    input_dir, sent_ids = run_day(
        "02-02 12:00", 2, bureau_answers=[answer(1, 1, "02-01 18:00")]
    )
    assert sent_ids == [2, 3, 102, 103]

    store_tracking_by_day(
        spark, input_dir, reload_day=date(2024, 1, 31), out_dir=out_dir
    )
    tables = updated(spark, input_dir, out_dir)
    retry_timestamps = dict(
        rows(tables.read(CUSTOMERS), "cliente_id", "program_update_date")
    )
    assert retry_timestamps == {
        1: at("02-01 12:00"),
        2: at("02-02 12:00"),
        3: at("02-02 12:00"),
        9: at("02-01 12:00"),
    }
    history_df = HistoryStore(RunStore(spark, out_dir)).read().drop("request_day")
    status_counts = row_counts(history_df, "third_party_number", "status_higienizacao")
    assert status_counts == {
        ("A", "OK"): 5,
        ("B", None): 5,
        ("C", None): 3,
        ("FED", None): 2,
    }
    assert row_counts(tables.read(TRACKING)) == row_counts(history_df)


def test_published_retry_timestamps_on_unchanged_input_match_snapshots(
    spark, odd_dir, out_dir
):
    for run_time in ("01-31 12:00", "02-01 12:00"):
        daily_sweep_run(
            spark,
            updated(spark, odd_dir, out_dir),
            policy=RetryPolicy(at(run_time)),
            out_dir=out_dir,
        )
    for table in STAGED_TABLES:
        assert row_counts(updated(spark, odd_dir, out_dir).read(table)) == row_counts(
            RunStore(spark, out_dir).latest(table)
        )


def test_new_registration_of_resent_id_has_no_retry_timestamp(spark, given, out_dir):
    initial_dir = given(
        request_tracking=[request()], staged_customers=[customer()], worklist=[cap(5)]
    )
    daily_sweep_run(spark, initial_dir, out_dir=out_dir)
    updated_tables = updated(
        spark,
        given(staged_customers=[customer("CORRECTED"), customer(org_id=2)]),
        out_dir,
    )
    assert rows(updated_tables.read(CUSTOMERS), "org_id", "program_update_date") == [
        (1, RUN_TIME),
        (2, None),
    ]


def test_incremental_merge_rewrites_only_affected_partitions(spark, given, out_dir):
    tracking = [
        request("OLD", 1, "01-02"),
        request("OLD", 1, None),
        request("B", 2),
        request("C", 3, "01-30"),
    ]
    answers = [
        answer(1, 2),
        answer(2, 1, "01-30", status_higienizacao="NEWEST"),
        answer(3, 4),
    ]
    merge_bureau_answers(
        spark, given(request_tracking=tracking, bureau_answers=answers), out_dir=out_dir
    )

    answers.append(
        answer(
            4, 1, status_higienizacao="LATE BUT OLDER", status_receita_federal="REGULAR"
        )
    )
    input_dir = given(request_tracking=tracking, bureau_answers=answers)
    merged_df = merge_bureau_answers(spark, input_dir, out_dir=out_dir, run_id="second")
    written_partitions = {
        path.name
        for path in Path(out_dir).glob(
            "data/request_history/run_id=second/*/request_day=*"
        )
    }
    assert written_partitions == {
        "request_day=2024-01-02",
        "request_day=__HIVE_DEFAULT_PARTITION__",
    }
    assert row_counts(merged_df) == row_counts(merge_bureau_answers(spark, input_dir))

    merged_df = merge_bureau_answers(
        spark, given(request_tracking=[*tracking, request("D", 4)]), out_dir=out_dir
    )
    statuses = rows(
        merged_df, "request_id", "status_higienizacao", "status_receita_federal"
    )
    assert statuses == [(1, "NEWEST", "REGULAR")] * 2 + [
        (2, "OK", None),
        (3, None, None),
        (4, "OK", None),
    ]
    assert rows(RunStore(spark, out_dir).read(QUARANTINED_ANSWERS), "answer_id") == [
        (3,)
    ]


def test_stored_history_stays_in_sync_with_input(spark, given, out_dir):
    other_tables = {"staged_customers": [customer()], "worklist": [cap(5)]}
    record_resends(
        spark,
        given(
            request_tracking=[request(), request("GONE", 5, "01-05")], **other_tables
        ),
        out_dir=out_dir,
    )

    updated_tables = updated(
        spark,
        given(request_tracking=[request(), request("B", 2)], **other_tables),
        out_dir,
    )
    assert rows(
        record_resends(spark, updated_tables, out_dir=out_dir), "request_id"
    ) == [(1,), (1,), (2,)]

    input_dir = given(
        request_tracking=[
            request(),
            request("B", 2),
            request("C", 3, "01-03"),
            request("D", 4, None),
        ]
    )
    daily_counts = rows(
        store_tracking_by_day(spark, input_dir, out_dir=out_dir),
        "request_day",
        "row_count",
    )
    assert daily_counts == [
        (None, 1),
        (date(2024, 1, 3), 1),
        (date(2024, 1, 29), 2),
        (date(2024, 1, 31), 1),
    ]


def test_recovery_case_does_not_mask_later_worklist_changes(spark, given, out_dir):
    customers_to_recover = [customer(last_update_date=None)]
    for _ in range(2):
        intake.build_recovery_case(
            spark,
            given(staged_customers=customers_to_recover, worklist=[cap(5)]),
            case="R",
            out_dir=out_dir,
        )
    worklist_df = updated(spark, given(worklist=[cap(7), listing(11)]), out_dir).read(
        WORKLIST
    )
    assert rows(worklist_df) == [
        (None, None, None, 7),
        (10, "TEP", "R", None),
        (11, "TEP", "CASE-1", None),
    ]


def test_uploaded_case_is_replayed_once_per_load(spark, given, out_dir):
    def upload_and_replay(*texts, **options):
        input_dir = given(
            worklist=[listing(5, case="CASE-9"), listing()],
            worklist_uploads=[
                {"line_id": line_id, "line_text": text}
                for line_id, text in enumerate(texts)
            ],
            support_commands=[
                make_command(1, 1, case="CASE-9"),
                make_command(2, 1, case="CASE-1"),
                make_command(3, 1, 7, "NGAT"),
            ],
        )
        return input_dir, rows(
            replay_uploaded_cases(spark, input_dir, out_dir=out_dir, **options),
            "command_id",
            "entity_id",
        )

    # Synthetic upload lines; the last is deliberately malformed.
    lines = ["7;TEP;CASE-9;", "7;TEP;CASE-9;", "7,0;TEP;CASE-1;"]
    assert (
        upload_and_replay(*lines, run_id="first")[1]
        == upload_and_replay(*lines, run_id="first")[1]
        == [(1, 5), (1, 7), (1, 7)]
    )
    input_dir, sent_rows = upload_and_replay(*lines, "8;NGAT;CASE-1;")
    assert sent_rows == [(2, 8), (2, 10)]
    replayed_df = messages_by_case(
        spark, updated(spark, input_dir, out_dir), case="CASE-9"
    )
    assert rows(replayed_df, "entity_id") == [(5,), (7,), (7,)]
