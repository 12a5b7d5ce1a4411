import json
from contextlib import contextmanager, nullcontext

import pytest

from tests.support import (
    assert_matches_sql,
    cap,
    make_command,
    customer,
    listing,
    request,
    rows,
)
from unstick import RunStore
from unstick.plans.delivery import (
    DeliveryError,
    client_endpoint,
    deliver,
    deliver_outboxes,
    deliver_sweep_requests,
    build_folder_endpoints,
)
from unstick.plans.dispatch import dispatch_commands
from unstick.plans.replays import contracts_by_key, messages_by_case
from unstick.plans.sweeps_sql import DAILY_SWEEP_RUN
from unstick.sources.runs import ConcurrentRunError, Run


@pytest.fixture
def folder(given):
    commands = [
        make_command(1, 0, entity_type="CLIENTE", case="CASE-1"),
        make_command(2, 1, 7, "NGAT"),
        make_command(3, 2, 10, "TEP"),
    ]
    return given(
        support_commands=commands,
        worklist=[listing(), listing(), listing(11)],
        staged_customers=[customer()],
    )


def test_interrupted_delivery_resumes_without_duplicates(
    spark, folder, out_dir, tmp_path
):
    drop_dir = str(tmp_path / "drop")
    endpoints = build_folder_endpoints(drop_dir)

    def deliver_one_then_fail(messages_df):
        endpoints["messages"](messages_df.limit(1))
        raise ConnectionError("the queue went away")

    with pytest.raises(ConnectionError):
        deliver_outboxes(
            spark,
            folder,
            endpoints={**endpoints, "messages": deliver_one_then_fail},
            out_dir=out_dir,
        )

    def fail_if_called(_):
        pytest.fail("an outbox with a receipt was offered again")

    completed_endpoints = dict.fromkeys(["contracts", "bureau"], fail_if_called)
    receipts_df = deliver_outboxes(
        spark, folder, endpoints={**endpoints, **completed_endpoints}, out_dir=out_dir
    )

    expected = [(1, "CLIENTE")] * 3 + [(2, "NGAT"), (3, "customer_cnpj")]
    assert rows(receipts_df, "command_id", "destination") == expected
    received_keys = [
        key
        for name in endpoints
        for key in rows(spark.read.parquet(f"{drop_dir}/{name}"), "delivery_key")
    ]
    assert (
        sorted(received_keys)
        == sorted(set(received_keys))
        == rows(receipts_df, "delivery_key")
    )


def test_client_endpoint_receives_each_run_once(spark, folder, out_dir, tmp_path):
    inbox = tmp_path / "client"
    inbox.mkdir()

    @contextmanager
    def connect():
        def send(row):
            with open(inbox / row.delivery_key, "x") as message_file:
                message_file.write(row.payload)

        yield send

    for run_id in ("first", "first", "second"):
        messages_by_case(spark, folder, out_dir=out_dir, run_id=run_id)
        deliver(RunStore(spark, out_dir), {"messages": client_endpoint(connect)})
    assert (
        sorted(json.loads(path.read_text())["entity_id"] for path in inbox.iterdir())
        == [10] * 4 + [11] * 2
    )


def test_deliver_rejects_unknown_outbox(spark, out_dir):
    with pytest.raises(ValueError, match="no outbox named invoices"):
        deliver(RunStore(spark, out_dir), {"invoices": print})


def test_command_is_dispatched_once_across_jobs(spark, given, out_dir):
    commands = [
        make_command(command_id, 1, command_id, "NGAT") for command_id in range(3)
    ]
    contracts_by_key(spark, given(support_commands=commands[:1]), out_dir=out_dir)
    input_dir = given(support_commands=commands[:2])
    assert rows(dispatch_commands(spark, input_dir, out_dir=out_dir), "command_id") == [
        (1,)
    ]
    assert rows(deliver_outboxes(spark, input_dir, out_dir=out_dir), "command_id") == [
        (0,),
        (1,),
    ]
    receipts_df = deliver_outboxes(
        spark, given(support_commands=commands), out_dir=out_dir
    )
    assert rows(receipts_df, "command_id") == [(0,), (1,), (2,)]
    assert spark.read.parquet(f"{out_dir}/delivered/contracts").count() == 3


def test_failed_dispatch_cannot_resume_after_another_run_processes_its_commands(
    spark, folder, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Run, "publish", lambda _: 1 / 0)
        dispatch_commands(spark, folder, out_dir=out_dir, run_id="stopped")
    dispatch_commands(spark, folder, out_dir=out_dir)
    with pytest.raises(ConcurrentRunError):
        dispatch_commands(spark, folder, out_dir=out_dir, run_id="stopped")


def test_each_sweep_request_has_one_receipt_with_full_payload(spark, odd_dir, out_dir):
    deliver_sweep_requests(spark, odd_dir, out_dir=out_dir)
    receipts_df = deliver_sweep_requests(spark, odd_dir, out_dir=out_dir)
    assert_matches_sql(
        receipts_df.drop("delivery_key", "source_run"), DAILY_SWEEP_RUN, odd_dir
    )
    assert (
        receipts_df.select("delivery_key").distinct().count() == receipts_df.count() > 0
    )


def test_retry_after_client_failure_sends_only_requests_without_receipts(
    spark, given, out_dir, tmp_path
):
    input_dir = given(
        request_tracking=[request()],
        staged_customers=[customer()] * 5,
        worklist=[cap(9)],
    )
    inbox = tmp_path / "bureau"
    inbox.mkdir()

    def make_client(capacity):
        def send(row):
            if len(list(inbox.iterdir())) >= capacity:
                raise ConnectionError("the bureau went away")
            (inbox / row.delivery_key).touch(exist_ok=False)

        return lambda: nullcontext(send)

    with pytest.raises(DeliveryError, match="3 bureau rows .* went away"):
        deliver_sweep_requests(spark, input_dir, client=make_client(2), out_dir=out_dir)
    assert deliver(RunStore(spark, out_dir), {}).count() == 2
    receipts_df = deliver_sweep_requests(
        spark, input_dir, client=make_client(9), out_dir=out_dir
    )
    assert rows(receipts_df, "delivery_key") == sorted(
        (path.name,) for path in inbox.iterdir()
    )
    assert receipts_df.count() == 5
