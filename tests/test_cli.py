import pytest

from tests.support import at, cap, make_command, customer, listing, request, rows
from unstick import RunStore
from unstick.catalog import get_all_jobs
from unstick.cli import build_parser, run_job
from unstick.sources.schemas import CUSTOMERS


def run(spark, command_line):
    return run_job(spark, build_parser().parse_args(command_line.split()))


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "line",
    [
        "daily_sweep_run in",
        "bureau_by_case in --out-dir out",
        "forecast_unanswered_requests in",
    ],
)
def test_required_arguments_do_not_fall_back_to_example_defaults(line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())


def test_single_command_dispatch_requires_call_option(spark, given, out_dir):
    command_line = f"dispatch_commands {given(worklist=[listing(case='CASE-7')])} --out-dir {out_dir} --case CASE-7"
    with pytest.raises(ValueError, match="needs --call"):
        run(spark, command_line)
    assert rows(
        run(spark, f"{command_line} --call contracts"), "outbox", "route", "entity_id"
    ) == [("contracts", "TEP", 10)]


def test_sweep_reads_retry_timestamps_from_previous_run(spark, given, out_dir):
    input_dir = given(
        request_tracking=[request()], staged_customers=[customer()], worklist=[cap(5)]
    )
    command_line = f"sweep_customer_cnpj {input_dir} --out-dir {out_dir} --updates-from {out_dir} --clock 2024-02-01T"
    assert run(spark, f"{command_line}08:00").count() == 1
    assert run(spark, f"{command_line}09:00").count() == 0
    assert rows(RunStore(spark, out_dir).latest(CUSTOMERS), "program_update_date") == [
        (at("02-01 08:00"),)
    ]


def test_deliver_sends_sweep_outbox_without_dispatching_commands(spark, given, out_dir):
    other_tables = {
        "staged_customers": [customer()],
        "worklist": [cap(5)],
        "support_commands": [make_command(1, 1, 7, "NGAT")],
    }
    run(
        spark,
        f"daily_sweep_run {given(request_tracking=[request()], **other_tables)} --out-dir {out_dir} --clock 2024-01-31",
    )
    assert run(spark, f"deliver {out_dir} --outbox messages").isEmpty()
    assert rows(run(spark, f"deliver {out_dir}"), "outbox", "destination") == [
        ("bureau", "customer_cnpj")
    ]
