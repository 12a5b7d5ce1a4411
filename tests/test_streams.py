import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    RUN_TIME,
    answer,
    assert_matches_sql,
    at,
    change,
    make_command,
    listing,
    request,
    rows,
    get_reference_sql,
    write_rows,
)
from unstick import RetryPolicy, RunStore
from unstick.catalog import get_section_jobs
from unstick.plans.dispatch import dispatch_commands
from unstick.sources.runs import Run
from unstick.sources.schemas import (
    ANSWERS,
    FEED,
    INPUT_TABLES,
    QUARANTINED_ANSWERS,
    STAGED_TABLES,
    TRACKING,
    WORKLIST,
)
from unstick.sources.workspace import run_concurrently
from unstick.streaming import live_table, outboxes, runner
from unstick.streaming.monitors import (
    AnswerTimeouts,
    RequestBursts,
    stream_answer_timeouts,
    stream_request_bursts,
)
from unstick.streaming.outboxes import (
    start_answer_ingest,
    stream_dispatch_commands,
    stream_route_contracts,
)
from unstick.streaming.runner import InputChangedError, read_inbox
from unstick.streaming.state import (
    PendingCustomers,
    stream_pending_customers,
    stream_request_state,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Add a file of rows to a table's inbox, and return the stream over that inbox."""
    numbers = count()

    def add_file(table, *records):
        inbox = tmp_path / f"{table.name}.parquet"
        inbox.mkdir(exist_ok=True)
        write_rows(inbox / f"{next(numbers)}.parquet", table, records)
        return read_inbox(spark, table, str(inbox))

    return add_file


def test_every_stream_survives_stops_before_and_after_publishing(
    spark, odd_dir, tmp_path, monkeypatch
):
    publish, stopped = Run.publish, set()

    def publish_or_stop(run):
        is_first_attempt = run.run_id not in stopped
        stopped.add(run.run_id)
        if is_first_attempt and run.run_id.endswith("0"):
            raise OSError("stopped before publishing")
        publish(run)
        if is_first_attempt and run.run_id.endswith("1"):
            raise OSError("stopped after publishing")
        return run

    monkeypatch.setattr(Run, "publish", publish_or_stop)
    monkeypatch.setattr(live_table, "FOLD_EVERY", 2)

    def stop_twice_and_finish(job):
        out_dir = tmp_path / job.__name__
        for moment in ("before", "after"):
            with pytest.raises(
                StreamingQueryException, match=f"stopped {moment} publishing"
            ):
                job(spark, odd_dir, out_dir=out_dir)
        assert_matches_sql(
            job(spark, odd_dir, out_dir=out_dir), get_reference_sql(job), odd_dir
        )
        assert len(RunStore(spark, out_dir).runs()) == 3

    run_concurrently(
        spark,
        [
            lambda job=job: stop_twice_and_finish(job)
            for job in get_section_jobs("Streams").values()
        ],
    )


def test_many_small_batches_are_folded_without_changing_the_result(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(live_table, "FOLD_EVERY", 2)

    def compare(job):
        result = job(spark, odd_dir, batches=7)
        assert_matches_sql(result, get_reference_sql(job), odd_dir)
        assert len({Path(path).parent for path in result.inputFiles()}) == 3

    jobs = [
        stream_request_state,
        stream_pending_customers,
        stream_request_bursts,
        stream_answer_timeouts,
    ]
    run_concurrently(spark, [lambda job=job: compare(job) for job in jobs])


def test_a_late_row_joins_two_bursts(spark, arrive, out_dir):
    bursts = RequestBursts(RunStore(spark, out_dir))
    times = (
        "01-29 10:00",
        "01-29 11:00",
        "01-29 11:00",
        "01-29 11:30",
        "01-29 12:00:00.000001",
    )
    bursts.start(
        arrive(TRACKING, *(request(date=time) for time in times))
    ).awaitTermination()
    assert rows(bursts.read()) == [("A", at("01-29 11:00"), at("01-29 11:30"), 3, 3)]

    bursts.start(
        arrive(TRACKING, request(date="01-29 10:30", status_higienizacao="OK"))
    ).awaitTermination()
    assert rows(bursts.read()) == [("A", at("01-29 10:00"), at("01-29 11:30"), 5, 4)]


def test_an_answer_counts_whether_it_arrives_before_its_request_or_long_after(
    spark, arrive, out_dir
):
    timeouts = AnswerTimeouts(RunStore(spark, out_dir))
    policy = RetryPolicy(RUN_TIME)
    requests = arrive(
        TRACKING,
        request(request_id=1),
        request(request_id=2),
        request(request_id=4, date="01-31 09:00"),
    )
    timeouts.start(requests, arrive(ANSWERS, answer(1, 3))).awaitTermination()
    assert rows(timeouts.read(policy), "request_id") == [(1,), (2,)]

    on_the_deadline = answer(2, 1, "01-30 10:00")
    too_late = answer(3, 2, "01-30 10:00:00.000001")
    answers = arrive(ANSWERS, on_the_deadline, too_late, answer(4, 2, "01-29 09:59:59"))
    timeouts.start(arrive(TRACKING, request(request_id=3)), answers).awaitTermination()
    assert rows(timeouts.read(policy), "request_id") == [(2,)]
    assert rows(timeouts.read(policy.at(at("02-01 09:00"))), "request_id") == [
        (2,),
        (4,),
    ]


def test_an_older_change_does_not_undo_a_delete(spark, arrive, out_dir, monkeypatch):
    monkeypatch.setattr(live_table, "FOLD_EVERY", 2)
    pending = PendingCustomers(RunStore(spark, out_dir))
    steps = [
        (change(1, "01-28 10:00"), [(1,)]),
        (change(2, "01-30 10:00", "D"), []),
        (change(3, "01-29 10:00"), []),
    ]
    for message, expected in steps:
        pending.start(arrive(FEED, message)).awaitTermination()
        assert rows(pending.read(), "change_id") == expected


def test_redelivered_answers_land_and_are_quarantined_once(spark, arrive, out_dir):
    store = RunStore(spark, out_dir)
    answers = [
        answer(1),
        answer(2, None),
        answer(3, date=None),
        answer(4, status_higienizacao=""),
    ]
    for _ in range(2):
        start_answer_ingest(
            arrive(ANSWERS, *answers, *answers), store
        ).awaitTermination()
    assert rows(store.read(ANSWERS), "answer_id") == [(1,)]
    quarantined = rows(store.read(QUARANTINED_ANSWERS), "answer_id", "reason")
    assert quarantined == [(2, "no_request_id"), (3, "no_time"), (4, "no_status")]


@pytest.mark.parametrize("files", [0, 1, 2, 3])
def test_a_folder_is_streamed_in_place_and_followed_whatever_it_held(
    spark, arrive, tmp_path, out_dir, files
):
    (tmp_path / "worklist.parquet").mkdir()
    for entity_id in range(files):
        arrive(WORKLIST, listing(entity_id))
    stream_route_contracts(spark, tmp_path, out_dir=out_dir)
    arrive(WORKLIST, listing(files))
    # A file that is moved in can be much older than the others.
    os.utime(tmp_path / "worklist.parquet" / f"{files}.parquet", (10**9, 10**9))
    routed = rows(
        stream_route_contracts(spark, tmp_path, out_dir=out_dir), "contract_id"
    )
    assert routed == [(entity_id,) for entity_id in range(files + 1)]
    assert not (Path(out_dir) / "inbox").exists()


def test_every_stream_picks_up_a_file_added_to_a_folder_of_one(
    spark, odd_dir, tmp_path
):
    def in_two_deliveries(job):
        folder = tmp_path / job.__name__
        tables = generate_edge_case_tables(seed=1)
        standing_still = (
            (WORKLIST, *STAGED_TABLES) if job is stream_dispatch_commands else ()
        )
        for half in (0, 1):
            for table in INPUT_TABLES:
                records = tables[table.name]
                if table in standing_still:
                    records = [] if half else records
                else:
                    records = records[half::2]
                (folder / f"{table.name}.parquet").mkdir(parents=True, exist_ok=True)
                write_rows(
                    folder / f"{table.name}.parquet" / f"{half}.parquet", table, records
                )
            result = job(spark, folder, out_dir=folder / "out")
        assert_matches_sql(result, get_reference_sql(job), odd_dir)

    run_concurrently(
        spark,
        [
            lambda job=job: in_two_deliveries(job)
            for job in get_section_jobs("Streams").values()
        ],
    )


def test_a_lone_file_that_has_changed_stops_the_stream(spark, tmp_path, out_dir):
    write_rows(tmp_path / "worklist.parquet", WORKLIST, [listing(1)])
    stream_route_contracts(spark, tmp_path, out_dir=out_dir)
    write_rows(tmp_path / "worklist.parquet", WORKLIST, [listing(2)])
    with pytest.raises(InputChangedError, match="worklist has changed"):
        stream_route_contracts(spark, tmp_path, out_dir=out_dir)


def test_a_batch_is_bounded_by_files_and_not_by_a_share(
    spark, arrive, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_FILES_PER_BATCH", 2)
    for entity_id in range(9):
        arrive(WORKLIST, listing(entity_id))
    assert stream_route_contracts(spark, tmp_path, out_dir=out_dir).count() == 9
    assert len(RunStore(spark, out_dir).runs()) == 5


def test_the_command_stream_narrows_its_tables_once_and_skips_what_has_run(
    spark, given, out_dir, monkeypatch
):
    narrowings = []
    narrow = outboxes._narrow_for_commands
    monkeypatch.setattr(
        outboxes,
        "_narrow_for_commands",
        lambda tables: narrowings.append(1) or narrow(tables),
    )
    commands = [make_command(command_id, 1, case="CASE-1") for command_id in range(3)]
    dispatch_commands(
        spark,
        given(support_commands=commands[:1], worklist=[listing()]),
        out_dir=out_dir,
    )
    sent = stream_dispatch_commands(
        spark, given(support_commands=commands, worklist=[listing()]), out_dir=out_dir
    )
    assert rows(sent, "command_id") == [(0,), (1,), (2,)] and len(narrowings) == 1
