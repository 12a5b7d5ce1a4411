from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    RUN_TIME,
    answer,
    at,
    row_counts,
    cap,
    change,
    customer,
    establishment,
    listing,
    request,
    rows,
)
from unstick import RetryPolicy, RunStore, Tables
from unstick.plans import intake
from unstick.plans.cycle import refresh_and_sweep
from unstick.plans.history import append_resends, merge_bureau_answers, record_resends
from unstick.plans.sweep_run import Sweep
from unstick.sources.history import HistoryStore
from unstick.sources.schemas import QUARANTINED_ANSWERS, TRACKING, WORKLIST
from unstick.sources.updates import with_published_updates


def updated(spark, input_dir, out_dir):
    return with_published_updates(Tables(spark, input_dir), RunStore(spark, out_dir))


def test_upload_lines_are_loaded_or_quarantined_without_reprocessing(
    spark, given, out_dir
):
    # Synthetic upload lines; the last four are deliberately malformed.
    texts = [
        " 007 ; TEP;CASE-1;",
        ";;;-2.50",
        "VALOR1;sistema_pedido;comentario;valor40",
        " ;; ",
    ]
    texts += [
        "7;TEP;CASE-1",
        "3,0E+09;TEP;CASE-1;",
        "7\n;TEP;CASE-1;",
        "7;TEP;CASE-1;2,5",
    ]
    lines = [
        {"line_id": line_id, "file_name": "list.csv", "line_text": text}
        for line_id, text in enumerate(texts)
    ]
    intake.load_worklist_uploads(
        spark, given(worklist_uploads=lines[1:6]), out_dir=out_dir
    )
    processed_df = intake.load_worklist_uploads(
        spark, given(worklist_uploads=lines), out_dir=out_dir
    )

    store = RunStore(spark, out_dir)
    assert processed_df.count() == len(lines)
    loaded_rows = rows(store.read(intake.UPLOADED_WORKLIST))
    assert loaded_rows == [
        (None, None, None, Decimal("-2.5")),
        (7, " TEP", "CASE-1", None),
    ]
    reasons = ["bad_fields", "bad_id", "bad_id", "bad_cap"]
    expected = [
        (line_id, "list.csv", texts[line_id], reason)
        for line_id, reason in enumerate(reasons, start=4)
    ]
    assert rows(store.read(intake.QUARANTINED_LINES)) == expected


def test_answer_merge_updates_each_status_independently_and_is_idempotent(
    spark, given, out_dir
):
    input_dir = given(
        request_tracking=[
            request(),
            request("B", 2, status_higienizacao="KEPT"),
            request("C", None, None),
        ],
        bureau_answers=[
            answer(1, status_higienizacao="FIRST", status_receita_federal="REGULAR"),
            answer(2, status_higienizacao="CORRECTED"),
            answer(3, date=None, status_higienizacao="UNDATED"),
            answer(4, 2, status_higienizacao=""),
            *[answer(5, 404), answer(6, None)] * 2,
        ],
    )
    merged_df = merge_bureau_answers(spark, input_dir, out_dir=out_dir)
    statuses = rows(
        merged_df, "third_party_number", "status_higienizacao", "status_receita_federal"
    )
    assert statuses == [
        ("A", "CORRECTED", "REGULAR"),
        ("B", "KEPT", None),
        ("C", None, None),
    ]
    quarantined_rows = rows(
        RunStore(spark, out_dir).read(QUARANTINED_ANSWERS), "answer_id", "reason"
    )
    assert quarantined_rows == [(5, "unknown_request_id"), (6, "no_request_id")]

    merge_bureau_answers(spark, updated(spark, input_dir, out_dir), out_dir=out_dir)
    assert row_counts(updated(spark, input_dir, out_dir).read(TRACKING)) == row_counts(
        merged_df
    )


def test_feed_upsert_preserves_retry_timestamps_and_is_idempotent(
    spark, given, out_dir
):
    input_dir = given(
        staged_customers=[
            customer("OLD", 1, org_id=None, program_update_date=at("01-30 08:00")),
            customer("OLDER", 1, org_id=None, program_update_date=at("01-20 08:00")),
            customer("DELETED", 2),
            customer("NEWER THAN FEED", 3),
        ],
        customer_feed=[
            change(1, "01-29 10:00", number="LOST TIE", entity_id=1, org_id=None),
            change(2, "01-29 10:00", number="REPLACED", entity_id=1, org_id=None),
            change(3, "01-30 10:00", "D", entity_id=2),
            change(4, "01-28 10:00", "D", entity_id=3),
            change(5, "01-28 10:00", number="INSERTED", entity_id=4),
            *[
                change(6, "01-30 10:00", None),
                change(7, None),
                change(8, "01-30 10:00", entity_id=None),
            ]
            * 2,
        ],
    )
    result_df = intake.upsert_customer_feed(spark, input_dir, out_dir=out_dir)
    actual = rows(result_df, "cliente_id", "cnpj", "program_update_date")
    assert actual == [
        (1, "REPLACED", at("01-30 08:00")),
        (3, "NEWER THAN FEED", None),
        (4, "INSERTED", None),
    ]
    quarantined_rows = rows(
        RunStore(spark, out_dir).read(intake.QUARANTINED_CHANGES), "change_id", "reason"
    )
    assert quarantined_rows == [
        (6, "unknown_change_type"),
        (7, "no_date"),
        (8, "no_id"),
    ]
    assert row_counts(
        intake.upsert_customer_feed(spark, updated(spark, input_dir, out_dir))
    ) == row_counts(result_df)


def test_recovery_case_adds_only_stale_or_missed_keys_not_already_in_worklist(
    spark, given, out_dir
):
    stale_fields = {"last_update_date": at("01-01 00:00")}
    missed_retry_fields = {"program_update_date": at("01-29 09:00")}
    input_dir = given(
        staged_customers=[
            customer(entity_id=entity_id, **stale_fields) for entity_id in (1, 2, 3)
        ],
        staged_establishments=[
            establishment(entity_id=2),
            establishment(entity_id=4, **missed_retry_fields),
        ],
        worklist=[listing(3), listing(1, case=None), cap(5)],
    )
    added_df = intake.build_recovery_case(
        spark, input_dir, case="CASE-9", out_dir=out_dir
    )
    assert rows(added_df) == [(1, "TEP", "CASE-9", None), (4, "TEP", "CASE-9", None)]
    tables = updated(spark, input_dir, out_dir)
    assert row_counts(tables.read(WORKLIST)) == row_counts(
        Tables(spark, input_dir).read(WORKLIST)
    ) + row_counts(added_df)
    assert intake.build_recovery_case(spark, tables, case="CASE-10").isEmpty()


def test_history_replaces_selected_days_and_prunes_partitions_on_lookback(
    spark, given, out_dir
):
    def make_tracking_df(*requests):
        return Tables(spark, given(request_tracking=requests)).read(TRACKING)

    history = HistoryStore(RunStore(spark, out_dir))
    dates = {
        "undated": None,
        "old": "01-02",
        "kept": "01-24",
        "gone": "01-29 10:00",
        "stale": "01-30 10:00",
    }
    history.load(
        make_tracking_df(*(request(name, date=text) for name, text in dates.items()))
    )
    initial_files = set(Path(out_dir).rglob("*.parquet"))
    reloaded_df = make_tracking_df(
        request("late", date="01-30 23:59:59"), request("ignored", date="01-24 10:00")
    )
    history.replace_days("reload", reloaded_df, [date(2024, 1, 29), date(2024, 1, 30)])

    assert rows(history.read(), "third_party_number") == [
        ("kept",),
        ("late",),
        ("old",),
        ("undated",),
    ]
    assert initial_files < set(Path(out_dir).rglob("*.parquet"))
    scanned_partitions = {
        Path(path).parent.name
        for path in history.read(since=date(2024, 1, 24)).inputFiles()
    }
    assert scanned_partitions == {"request_day=2024-01-24", "request_day=2024-01-30"}


def test_record_resends_is_idempotent_per_run_id(spark, given, out_dir):
    input_dir = given(
        request_tracking=[request()],
        staged_customers=[customer(), customer()],
        worklist=[cap(5)],
    )
    for _ in range(2):
        history_df = record_resends(spark, input_dir, out_dir=out_dir, run_id="day")
    assert rows(history_df, "request_id", "request_date") == [
        (1, at("01-29 10:00")),
        (1, RUN_TIME),
        (1, RUN_TIME),
    ]


def test_daily_cycle_resends_until_request_is_answered_or_customer_is_deleted(
    spark, given, out_dir
):
    inputs = {
        "request_tracking": [
            request(number, request_id) for request_id, number in enumerate("ABCD")
        ],
        "staged_customers": [
            customer(number, entity_id) for entity_id, number in enumerate("ABCD")
        ],
        "worklist": [cap(5)],
    }
    first_day_dir = given(**inputs, bureau_answers=[answer(1, 0)])
    assert rows(
        refresh_and_sweep(spark, first_day_dir, out_dir=out_dir), "entity_id"
    ) == [(1,), (2,), (3,)]

    second_day_dir = given(
        **inputs,
        bureau_answers=[answer(2, 1)],
        customer_feed=[change(1, "02-01", "D", entity_id=2)]
    )
    for _ in range(2):
        sent_df = refresh_and_sweep(
            spark,
            second_day_dir,
            policy=RetryPolicy(at("02-01 12:00")),
            out_dir=out_dir,
        )
        assert rows(sent_df, "entity_id") == [(3,)]
    history_df = updated(spark, second_day_dir, out_dir).read(TRACKING)
    status_counts = row_counts(history_df, "third_party_number", "status_higienizacao")
    assert status_counts == {
        ("A", "OK"): 1,
        ("B", "OK"): 2,
        ("C", None): 2,
        ("D", None): 3,
    }


def test_append_resends_rejects_unpublished_run(spark, empty_dir, out_dir):
    store = RunStore(spark, out_dir)
    with pytest.raises(ValueError, match="not published"):
        append_resends(
            HistoryStore(store),
            Sweep(Tables(spark, empty_dir), store.run(), RetryPolicy(RUN_TIME)),
        )
