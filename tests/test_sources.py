from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import make_command, customer, listing, request, rows
from unstick import RunStore, Tables
from unstick.catalog import get_all_jobs
from unstick.models.forecast import forecast_unanswered_requests
from unstick.plans.casework import run_cases_and_sweeps
from unstick.plans.intake import validate_inputs
from unstick.plans.replays import bureau_by_case, contracts_by_case
from unstick.plans.sweeps import daily_sweep_run
from unstick.reports.queues import open_requests
from unstick.sources import runs
from unstick.sources.files import HadoopFolder
from unstick.sources.schemas import INPUT_TABLES, TRACKING, WORKLIST, Table
from unstick.sources.tables import SchemaError
from unstick.sources.workspace import materialize, get_shared_dir, run_concurrently

LEFT = Table("left", {"id": "bigint"})
RIGHT_TABLE = Table("right", {"id": "bigint", "side": "string"}, ("side",))


def test_publish_is_atomic_and_idempotent(spark, out_dir):
    valid_df = spark.range(3).withColumn("side", F.lit("007"))
    failing_df = valid_df.filter(F.assert_true(F.col("id") < 2).isNull())
    with pytest.raises(PySparkException):
        RunStore(spark, out_dir).publish("1", {LEFT: valid_df, RIGHT_TABLE: failing_df})
    store = RunStore(spark, out_dir)
    assert store.runs() == [] and store.read(LEFT).isEmpty()

    store.publish("1", {LEFT: valid_df, RIGHT_TABLE: valid_df})
    store.publish("1", {LEFT: spark.range(100), RIGHT_TABLE: failing_df})
    assert rows(store.read(LEFT)) == [(0,), (1,), (2,)]
    assert rows(store.read(RIGHT_TABLE)) == [(0, "007"), (1, "007"), (2, "007")]


def test_run_id_cannot_be_reused_for_different_tables(spark, out_dir):
    RunStore(spark, out_dir).publish("today", {LEFT: spark.range(1)})
    with pytest.raises(ValueError, match="already used for other work"):
        RunStore(spark, out_dir).publish("today", {RIGHT_TABLE: spark.range(1)})


def test_read_unions_runs_and_latest_returns_last_published(spark, out_dir):
    store = RunStore(spark, out_dir)
    store.publish("z", {LEFT: spark.range(1), RIGHT_TABLE: spark.range(0)})
    store.publish("a", {LEFT: spark.range(5, 6)})
    store.publish("m", {RIGHT_TABLE: spark.range(1)})
    assert [run.run_id for run in store.runs()] == ["z", "a", "m"]
    assert rows(store.read(LEFT, with_run_id=True)) == [(0, "z"), (5, "a")]
    assert rows(store.read(RIGHT_TABLE)) == [(0, None)]
    assert rows(store.latest(LEFT)) == [(5,)]


def test_first_concurrent_attempt_to_publish_wins(spark, out_dir):
    def build_after_competing_publish():
        RunStore(spark, out_dir).publish("race", {LEFT: spark.range(1)})
        return {LEFT: spark.range(7, 8)}

    slow_run = (
        RunStore(spark, out_dir)
        .run("race")
        .save(LEFT.name, build_after_competing_publish)
        .publish()
    )
    assert (
        rows(slow_run.read(LEFT)) == rows(RunStore(spark, out_dir).read(LEFT)) == [(0,)]
    )
    assert not list(Path(out_dir).rglob("*draft*"))


@pytest.mark.parametrize("run_id", ["", "../elsewhere", "a/b", "_hidden", "a*"])
def test_rejects_run_id_that_is_not_path_safe(spark, out_dir, run_id):
    with pytest.raises(ValueError, match="run id"):
        RunStore(spark, out_dir).run(run_id)


@pytest.mark.parametrize(
    "job",
    [validate_inputs, daily_sweep_run, open_requests, forecast_unanswered_requests],
)
def test_schema_mismatch_raises_descriptive_error(spark, given, tmp_path, job):
    tables = Tables(spark, given(request_tracking=[request()]))
    invalid_df = (
        tables.stored(TRACKING)
        .drop("status_higienizacao")
        .withColumn("request_id", F.lit("1"))
    )
    invalid_df.write.parquet(str(tmp_path / "request_tracking.parquet"))
    other_tables = {
        table.name: tables.stored(table)
        for table in INPUT_TABLES
        if table is not TRACKING
    }
    message = "request_tracking: column request_id is string, not bigint; column status_higienizacao is missing"
    with pytest.raises(SchemaError, match=message):
        job(spark, Tables(spark, tmp_path, **other_tables))


def test_missing_column_fails_every_job(spark, given):
    input_dir = given()
    for path in Path(input_dir).iterdir():
        pq.write_table(pq.read_table(path).remove_column(1), path)

    def assert_raises_schema_error(job):
        with pytest.raises(SchemaError, match="is missing"):
            job(spark, input_dir)

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(assert_raises_schema_error, get_all_jobs().values()))


def test_string_worklist_ids_fail_only_the_case_with_an_invalid_id(spark, given):
    worklist_df = spark.read.parquet(
        f"{given(worklist=[listing(), listing(case='CASE-2')])}/worklist.parquet"
    )
    tables = Tables(
        spark,
        worklist=worklist_df.withColumn(
            "valor1", F.expr("if(comentario = 'CASE-1', '010', 'n/a')")
        ),
    )
    assert rows(contracts_by_case(spark, tables)) == [("TEP", "TEP", 10)]
    with pytest.raises(PySparkException, match="n/a"):
        contracts_by_case(spark, tables, case="CASE-2")


def test_string_typed_worklist_file_fails_only_calls_using_invalid_ids(spark, given):
    commands = [
        make_command(option, option, entity_type="CLIENTE", case="GOOD")
        for option in range(3)
    ]
    commands += [
        make_command(10 + option, option, entity_type="CLIENTE", case="BAD")
        for option in range(3)
    ]
    commands += [
        make_command(20, 0, entity_type="FATURA", case="BAD"),
        make_command(21, 1, case="HUGE"),
    ]
    input_dir = given(
        support_commands=commands,
        request_tracking=[request()],
        staged_customers=[customer()],
    )
    # The ids in the last two rows are deliberately unparseable.
    raw_rows = [
        (None, None, None, " 2.5"),
        (" 010 ", "TEP", "GOOD", ""),
        ("", "TEP", "GOOD", None),
    ]
    raw_rows += [
        ("-7", "NGAT", "BAD", None),
        ("1e1", "REPOM", "BAD", None),
        ("9" * 19, "TEP", "HUGE", None),
    ]
    pq.write_table(
        pa.table(list(zip(*raw_rows)), names=list(WORKLIST.columns)),
        f"{input_dir}/worklist.parquet",
    )

    assert rows(run_cases_and_sweeps(spark, input_dir)) == [
        (None, "sweep_customer_cnpj", 1, None),
        (None, "sweep_customer_cpf", 0, None),
        (None, "sweep_establishment", 0, None),
        (0, "messages_by_case", 2, None),
        (1, "contracts_by_case", 2, None),
        (2, "bureau_by_case", 1, None),
        (10, "messages_by_case", 0, "INVALID_NUMBER"),
        (11, "contracts_by_case", 1, None),
        (12, "bureau_by_case", 0, "INVALID_NUMBER"),
        (20, "messages_by_case", 0, "CASE_NOT_FOUND"),
        (21, "contracts_by_case", 0, "INVALID_NUMBER"),
    ]
    assert bureau_by_case(spark, input_dir, case="GOOD").count() == 1
    assert rows(contracts_by_case(spark, input_dir, case="BAD"), "contract_id") == [
        (-7,)
    ]
    with pytest.raises(PySparkException, match="valor1 is not a number: 1e1"):
        bureau_by_case(spark, input_dir, case="BAD")


def test_listing_runs_reads_most_manifests_from_index(spark, out_dir, monkeypatch):
    monkeypatch.setattr(runs, "INDEX_EVERY", 4)
    for i in range(9):
        RunStore(spark, out_dir).run(f"run-{8 - i}").publish()
    opened_files, read = [], HadoopFolder.read
    monkeypatch.setattr(
        HadoopFolder,
        "read",
        lambda folder, name: opened_files.append(name) or read(folder, name),
    )
    assert [run.run_id for run in RunStore(spark, out_dir).runs()] == [
        f"run-{8 - i}" for i in range(9)
    ]
    assert sorted(opened_files) == [
        "index/4.json",
        "index/8.json",
        "published/run-0.json",
    ]


def test_missing_or_unknown_table_is_named_in_error(spark):
    with pytest.raises(ValueError, match="reads worklist"):
        contracts_by_case(spark, Tables(spark))
    with pytest.raises(ValueError, match="unknown table customers"):
        Tables(spark, customers=spark.range(1))


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_dir(make_fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared/unstick"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", None))


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    shared_dir = HadoopFolder(spark, get_shared_dir(spark)).path.removeprefix("file:")
    assert materialized_df.inputFiles() and all(
        shared_dir in path for path in materialized_df.inputFiles()
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(1).count]) == [
        2,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(2).count, lambda: 1 / 0])
