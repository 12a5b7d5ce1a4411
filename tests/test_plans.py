"""Test the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import RUN_TIME, row_counts, make_command, customer, listing, request
from unstick import RetryPolicy, RunStore, Tables
from unstick.functions.branches import BRANCHES
from unstick.operators import replay
from unstick.operators.backlog import match_backlog
from unstick.operators.joins import lookup
from unstick.operators.ordered import before, with_running
from unstick.plans.dispatch import SupportCommand, build_command_outputs
from unstick.reports.bureau import top_unanswered_numbers
from unstick.reports.queues import open_requests
from unstick.reports.registrations import misspelt_tax_numbers
from unstick.sources.history import HistoryStore
from unstick.sources.schemas import BUREAU_OUTBOX, COMMANDS, MESSAGE_OUTBOX, TRACKING
from unstick.stages.sweep_stages import backlog_gate


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.fixture
def one_third_hot(spark):
    return spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def test_sweeps_scan_history_once_with_lookback_pushdown(spark, odd_dir, plan_of):
    plan = plan_of(
        match_backlog(Tables(spark, odd_dir), RetryPolicy(RUN_TIME), BRANCHES)
    )
    (history_scan,) = find_file_scans(plan, "request_tracking")
    assert "GreaterThanOrEqual(request_date,2024-01-24T00:00)" in history_scan
    for scan in find_file_scans(plan, "staged_customers"):
        assert (
            "EqualTo(status_processamento,SOLICITADA HIGIENIZACAO)" in scan
            and "request_id" not in scan
        )


def test_sweep_prunes_stored_history_partitions(spark, odd_dir, out_dir, plan_of):
    tables = Tables(spark, odd_dir)
    store = RunStore(spark, out_dir)
    policy = RetryPolicy(RUN_TIME)
    history = HistoryStore(store)
    history.load(tables.read(TRACKING))
    matches_df = match_backlog(
        tables.replacing(request_tracking=history.read()), policy, BRANCHES
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*request_day#\d+ >= 2024-01-24", plan_of(matches_df)
    )
    assert row_counts(matches_df) == row_counts(match_backlog(tables, policy, BRANCHES))


@pytest.fixture
def bureau_plans(plan_of, monkeypatch):
    """Return a function that captures the plan of every step in building the bureau outbox for given commands."""
    step_dfs = []
    original_materialize = replay.materialize
    monkeypatch.setattr(
        replay,
        "materialize",
        lambda df: step_dfs.append(df) or original_materialize(df),
    )

    def explain(tables, commands):
        step_dfs.clear()
        step_dfs.append(build_command_outputs(tables, commands)[BUREAU_OUTBOX]())
        return "".join(map(plan_of, step_dfs))

    return explain


def test_single_command_pushes_down_argument_filters(spark, odd_dir, bureau_plans):
    tables = Tables(spark, odd_dir)
    by_key_plan = bureau_plans(tables, SupportCommand("bureau", 7, "TEP"))
    assert (
        "EqualTo(cliente_id,7)" in by_key_plan
        and "EqualTo(estabelecimento_id,7)" in by_key_plan
    )
    by_case_plan = bureau_plans(tables, SupportCommand("bureau", case="CASE-2"))
    assert "EqualTo(comentario,CASE-2)" in by_case_plan


def test_sweeps_and_commands_avoid_unscalable_operators(
    spark, odd_dir, plan_of, many_partitions
):
    tables = Tables(spark, odd_dir)
    output_dfs = [
        build()
        for build in build_command_outputs(tables, tables.stored(COMMANDS)).values()
    ]
    for df in (match_backlog(tables, RetryPolicy(RUN_TIME), BRANCHES), *output_dfs):
        assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan_of(df))


@pytest.mark.parametrize("job", [open_requests, top_unanswered_numbers])
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, plan_of, job):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        plan_of(job(spark, odd_dir)),
    )


def test_lookup_triggers_aqe_skew_join_unlike_plain_join(
    one_third_hot, plan_of, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    lookup_df = one_third_hot.groupBy("key").agg(F.max("value").alias("highest"))

    def uses_skew_join(joined_df):
        count_df = joined_df.selectExpr("count_if(value = highest)")
        count_df.collect()
        return "skew=true" in plan_of(count_df)

    assert uses_skew_join(lookup(one_third_hot, lookup_df, ["key"]))
    assert not uses_skew_join(one_third_hot.join(lookup_df, "key", "left"))


def test_running_total_distributes_hot_key_across_tasks(
    one_third_hot, many_partitions, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    running_df = with_running(
        one_third_hot, ["key"], ["value"], place=before(F.sum, F.lit(1))
    )
    task_stats_df = (
        running_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max("place"))
    )
    _, sizes, max_positions = zip(*task_stats_df.collect())
    assert max(filter(None, max_positions)) == 99_999 and max(sizes) < 20_000


def test_only_survivorship_rule_scans_all_establishments(spark, odd_dir, plan_of):
    plan = plan_of(
        match_backlog(Tables(spark, odd_dir), RetryPolicy(RUN_TIME), BRANCHES)
    )
    probe_scan, survivor_scan = find_file_scans(plan, "staged_establishments")
    assert (
        "EqualTo(status_processamento,SOLICITADA HIGIENIZACAO)" in probe_scan
        and "EqualTo(sistema_origem,REPOM)" in probe_scan
    )
    assert "sistema_origem" not in survivor_scan


def test_backlog_gate_does_not_shuffle_queue_by_branch(
    spark, odd_dir, plan_of, many_partitions
):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)", plan_of(backlog_gate(spark, odd_dir))
    )
    assert shuffle_keys and all("entity_id" in key for key in shuffle_keys)


def test_bureau_outbox_scans_worklist_once(spark, odd_dir, bureau_plans):
    tables = Tables(spark, odd_dir)
    assert (
        len(find_file_scans(bureau_plans(tables, tables.stored(COMMANDS)), "worklist"))
        == 1
    )


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    ("option", "outbox"), [(0, MESSAGE_OUTBOX), (2, BUREAU_OUTBOX)]
)
def test_large_case_with_many_commands_is_distributed_across_tasks(
    spark, given, many_partitions, option, outbox
):
    input_dir = given(
        support_commands=[
            make_command(command_id, option, entity_type="CLIENTE", case="CASE-1")
            for command_id in range(15_000)
        ],
        worklist=map(listing, range(200)),
        staged_customers=[
            customer(str(entity_id), entity_id) for entity_id in range(200)
        ],
    )
    tables = Tables(spark, input_dir)
    sizes = get_partition_sizes(
        build_command_outputs(tables, tables.stored(COMMANDS))[outbox]()
    )
    assert sum(sizes) == 3_000_000 and max(sizes) < 750_000


def test_normalized_tax_number_with_many_variants_is_distributed_across_tasks(
    spark, given, many_partitions
):
    variants = [f"7{chr(0x4E00 + offset)}" for offset in range(3100)]
    input_dir = given(
        request_tracking=map(request, variants[100:]),
        staged_customers=map(customer, variants[:100]),
    )
    sizes = get_partition_sizes(misspelt_tax_numbers(spark, input_dir))
    assert sum(sizes) == 300_000 and max(sizes) < 90_000
