"""Check that the rows sorted per task stay bounded as a table grows, even with few shuffle partitions."""

from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    RUN_TIME,
    answer,
    assert_matches_sql,
    customer,
    request,
    rows,
    get_reference_sql,
    write_tables,
)
from unstick.operators import answers, ordered
from unstick.reports import bureau, estimates, registrations, trails

ROWS_PER_TASK = 1_000
NUM_REQUESTS = 24_000


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write one request per second, a third of them for one hot key. Every seventh is answered after a minute."""
    requests, answer_rows, customers = [], [], []
    for i in range(NUM_REQUESTS):
        tax_id = str(i % 2_000) if i % 3 else "hot"
        sent_at = RUN_TIME + timedelta(seconds=i)
        status = None if i % 7 else "OK"
        requests.append(
            request(tax_id, i, request_date=sent_at, status_higienizacao=status)
        )
        if status:
            answer_rows.append(answer(i, i, answered_at=sent_at + timedelta(minutes=1)))
        if i % 11 == 0:
            customers.append(
                customer(
                    tax_id, i, last_update_date=sent_at, program_update_date=sent_at
                )
            )
    input_dir = tmp_path_factory.mktemp("history")
    return write_tables(
        input_dir,
        request_tracking=requests,
        bureau_answers=answer_rows,
        staged_customers=customers,
    )


def get_task_row_counts(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return partition_ids.value_counts().field("counts").to_pylist()


@pytest.fixture
def run_in_small_tasks(spark, history, monkeypatch, configure):
    """Provide a job runner that checks the row count of every task in which `module` computes running aggregates."""
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    configure({"spark.sql.shuffle.partitions": "2"})

    def run(job, module):
        task_sizes = []

        def with_running_spy(*args, totals=None, **kwargs):
            running_df = ordered.with_running(*args, **kwargs)
            task_sizes.extend(get_task_row_counts(running_df))
            return (
                ordered.with_running(*args, totals=totals, **kwargs)
                if totals
                else running_df
            )

        monkeypatch.setattr(module, "with_running", with_running_spy)
        result_df = job(spark, history)
        assert max(task_sizes) < 2 * ROWS_PER_TASK
        return result_df

    return run


def test_requests_around_update_task_size_is_bounded(run_in_small_tasks, history):
    job = registrations.requests_around_update
    assert_matches_sql(
        run_in_small_tasks(job, registrations), get_reference_sql(job), history
    )


def test_answer_delays_task_size_is_bounded(run_in_small_tasks):
    actual = rows(run_in_small_tasks(estimates.approx_answer_delays, answers))
    assert actual == [("STAGING-CUSTOMERS", len(range(0, NUM_REQUESTS, 7)), 60, 60, 60)]


def test_requests_and_answers_are_shuffled_with_single_timestamp_column(
    spark, given, monkeypatch
):
    shuffled_dtypes = []

    def with_running_spy(timeline_df, *args, **kwargs):
        shuffled_dtypes.extend(dtype for _, dtype in timeline_df.dtypes)
        return ordered.with_running(timeline_df, *args, **kwargs)

    monkeypatch.setattr(answers, "with_running", with_running_spy)
    times = [RUN_TIME + timedelta(seconds=i) for i in range(6)]
    input_dir = given(
        request_tracking=[
            request("1", 7, request_date=ts)
            for ts in (times[1], times[2], times[2], times[5], None)
        ],
        bureau_answers=[answer(i, 7, answered_at=times[i]) for i in (0, 1, 4)],
    )
    assert rows(estimates.approx_answer_delays(spark, input_dir)) == [
        ("STAGING-CUSTOMERS", 2, 0, 2, 2)
    ]
    assert shuffled_dtypes.count("timestamp_ntz") == 1


def test_unanswered_streaks_task_size_is_bounded(run_in_small_tasks, history):
    job = bureau.unanswered_streaks
    assert_matches_sql(run_in_small_tasks(job, bureau), get_reference_sql(job), history)


def generate_request_history(get_tax_id):
    """Yield one request per second, with every fourth one answered."""
    for i in range(NUM_REQUESTS):
        sent_at = RUN_TIME + timedelta(seconds=i)
        status = "OK" if i % 4 == 3 else None
        yield request(
            get_tax_id(i), i, request_date=sent_at, status_higienizacao=status
        )


def test_streak_aggregation_task_size_is_bounded(spark, given, monkeypatch, configure):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", ROWS_PER_TASK)
    configure({"spark.sql.shuffle.partitions": "2"})
    # Add a hot key whose requests are all answered, to exercise both the regular and the skew-handling code paths.
    times = (RUN_TIME + timedelta(seconds=i) for i in range(4 * ROWS_PER_TASK))
    hot_key_requests = [
        request("hot", request_date=sent_at, status_higienizacao="OK")
        for sent_at in times
    ]
    input_dir = given(
        request_tracking=[
            *generate_request_history(lambda i: str(i // 8)),
            *hot_key_requests,
        ]
    )
    streaks_df = bureau.unanswered_streaks(spark, input_dir)
    task_sizes = get_task_row_counts(streaks_df)
    assert (
        4 * sum(task_sizes) == NUM_REQUESTS and 4 * max(task_sizes) < 2 * ROWS_PER_TASK
    )
    assert_matches_sql(
        streaks_df, get_reference_sql(bureau.unanswered_streaks), input_dir
    )


def test_resend_success_task_size_is_bounded(run_in_small_tasks, history):
    job = bureau.resend_success_by_attempt
    assert_matches_sql(run_in_small_tasks(job, bureau), get_reference_sql(job), history)


def test_hot_key_streaks_merge_across_slices_with_bounded_task_size(
    spark, given, monkeypatch, configure
):
    task_sizes = []

    def unanswered_runs_spy(tracking_df, find_streaks=bureau._unanswered_runs):
        streaks_df = find_streaks(tracking_df)
        task_sizes.extend(get_task_row_counts(streaks_df))
        return streaks_df

    monkeypatch.setattr(ordered, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(bureau, "_unanswered_runs", unanswered_runs_spy)
    configure({"spark.sql.shuffle.partitions": "2"})
    # The first and last unanswered streaks each span several slices, and the last is never closed by an answer.
    offsets = [
        *range(-3 * ROWS_PER_TASK, 0),
        *range(NUM_REQUESTS, NUM_REQUESTS + 3 * ROWS_PER_TASK),
    ]
    unanswered = [
        request("hot", request_date=RUN_TIME + timedelta(seconds=offset))
        for offset in offsets
    ]
    input_dir = given(
        request_tracking=[*generate_request_history(lambda i: "hot"), *unanswered]
    )
    job = bureau.resend_success_by_attempt
    assert_matches_sql(job(spark, input_dir), get_reference_sql(job), input_dir)
    assert sum(task_sizes) == NUM_REQUESTS // 4 + 1 and max(task_sizes) < ROWS_PER_TASK


def test_timeline_is_written_in_sorted_ranges_and_joins_only_hot_keys(
    spark, history, monkeypatch
):
    joined_keys = set()
    original_lookup = trails.lookup

    def lookup_spy(events_df, *args, **kwargs):
        joined_keys.update(rows(events_df, "tax_number"))
        return original_lookup(events_df, *args, **kwargs)

    monkeypatch.setattr(ordered, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    monkeypatch.setattr(trails, "lookup", lookup_spy)
    timeline_df = trails.tax_number_timeline(spark, history)
    assert joined_keys == {("hot",)}
    assert_matches_sql(
        timeline_df, get_reference_sql(trails.tax_number_timeline), history
    )

    files = [pq.read_table(path).to_pydict() for path in timeline_df.inputFiles()]
    key_ranges = sorted(
        list(zip(file["tax_number"], file["place"])) for file in files if file["place"]
    )
    assert len(key_ranges) > 10
    assert all(
        left < right
        for left, right in pairwise(key for keys in key_ranges for key in keys)
    )
