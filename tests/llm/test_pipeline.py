import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import row_counts, rows
from unstick.llm import queries
from unstick.sources.workspace import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages_separately(spark, docs, sf_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sf_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def collect_doc_ids(df):
    return {doc_id for (doc_id,) in row_counts(df, "doc_id")}


def test_each_stage_processes_previous_stage_output(spark, sample):
    docs = queries.read_table(spark, sample, "documents")
    filtered_df, deduplicated_df, decontaminated_df, mixed_df, sharded_df = (
        run_stages_separately(spark, docs, sample)
    )

    ratings_df = queries.labels_to_ratings(queries.read_table(spark, sample, "labels"))
    junk_ids, toxic_ids, clean_ids = (
        collect_doc_ids(ratings_df.filter(F.col("grade") == grade))
        for grade in range(3)
    )
    assert collect_doc_ids(filtered_df) == collect_doc_ids(
        queries.quality_grades(spark, sample).filter("keep")
    )
    # The sample has about 40 toxic examples across four languages, too few for the model to learn rare insults.
    assert (
        clean_ids <= collect_doc_ids(filtered_df)
        and not junk_ids & collect_doc_ids(filtered_df)
        and len(toxic_ids & collect_doc_ids(filtered_df)) <= len(toxic_ids) / 3
    )

    groups_df = queries.simhash_groups(spark, sample).join(
        filtered_df, "doc_id", "semi"
    )
    assert (
        collect_doc_ids(deduplicated_df)
        == collect_doc_ids(
            groups_df.groupBy("component_id").agg(F.min("doc_id").alias("doc_id"))
        )
        < collect_doc_ids(filtered_df)
    )

    contaminated_ids = collect_doc_ids(
        queries.benchmark_contamination(spark, sample).filter("contaminated")
    )
    assert (
        collect_doc_ids(decontaminated_df)
        == collect_doc_ids(deduplicated_df) - contaminated_ids
        < collect_doc_ids(deduplicated_df)
    )

    assert set(row_counts(mixed_df)) < set(row_counts(decontaminated_df)) and max(
        row_counts(mixed_df).values()
    ) in (2, 3)
    assert row_counts(sharded_df.drop("shard", "slot")) == row_counts(mixed_df)
    assert row_counts(corpus_pipeline.run(spark, sample)) == row_counts(sharded_df)


def test_all_stages_handle_edge_case_rows(spark, stored):
    stored("documents", DOCUMENTS_SCHEMA, [])
    stored("labels", "doc_id long, quality int, toxic int", [(None, None, None)])
    sf_dir = stored("benchmark", "item_id long, text string", [(None, None)])
    texts = [None, "", "a twin", "a twin", " ".join(generate_text(0, 100_000))]
    records = [
        *((n // 2, text, None, None, None) for n, text in enumerate(texts)),
        (None, "no id", None, None, None),
    ]
    edge_case_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, records), "keep", "matches", "copies", "rate"
    )
    sharded_df = run_stages_separately(spark, edge_case_df, sf_dir)[-1]
    assert rows(sharded_df, "doc_id", "keep", "copies") == [
        (doc_id, "mine", "mine") for doc_id in (None, 0, 1, 2)
    ]
    assert_conflicting_columns_preserved(sharded_df)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_handles_empty_input(spark, sample, stage):
    assert rows(stage(spark, table(spark, DOCUMENTS_SCHEMA, []), sample)) == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample, out_dir, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter(F.assert_true(F.col("doc_id") < 0).isNull())

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("mix", corpus_pipeline.mix_to_weights), ("shard", failing_stage)],
    )
    with pytest.raises(PySparkException):
        corpus_pipeline.run(spark, sample, out_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("mix", failing_stage), ("shard", corpus_pipeline.place_in_shards)],
    )
    expected_count = (
        queries.source_mixture(spark, sample).agg(F.sum("copies")).first()[0]
    )
    assert corpus_pipeline.run(spark, sample, out_dir).count() == expected_count


def test_rerun_picks_up_appended_documents(spark, stored, out_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    stored("labels", "doc_id long, quality int, toxic int", [])
    stored("benchmark", "item_id long, text string", [])
    sf_dir = stored("documents", DOCUMENTS_SCHEMA, [(1, "early")])
    first_run_df, rerun_df = (
        corpus_pipeline.run(spark, sf_dir, out_dir) for _ in range(2)
    )
    assert rerun_df.inputFiles() == first_run_df.inputFiles()
    table(spark, DOCUMENTS_SCHEMA, [(2, "late")]).write.mode("append").parquet(
        f"{sf_dir}/documents.parquet"
    )
    assert collect_doc_ids(corpus_pipeline.run(spark, sf_dir, out_dir)) == {1, 2}
    assert collect_doc_ids(first_run_df) == {1}
