import random

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import row_counts, rows
from unstick.llm import quality, queries
from unstick.llm.ordinal import fit_cumulative_link
from unstick.llm.quality import QualityModel, grade_documents, train_quality_model

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_graded_text(seed, grade, num_words=60):
    """Generate text for a quality grade: 1 is repetitive, 3 contains a made-up insult, and 5 is clean."""
    words = random.Random(seed).choices(generate_text(0, 3_000), k=num_words)
    if grade == 3:
        words[::20] = ["blorp"] * len(words[::20])
    return " ".join(sorted(words[:4] * 15) if grade == 1 else words) + "."


@pytest.fixture(scope="module")
def rated(spark):
    grades = [1, 3, 5, 5] * 50
    texts = [(n, generate_graded_text(n, grade)) for n, grade in enumerate(grades)]
    edge_case_texts = [(None, "x"), (900, None), *texts[:9]]
    edge_case_ratings = [(None, 1), (0, None), (900, 9), (901, 9), (0, 1)]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, texts + edge_case_texts), "grade", "hash"
    )
    return docs, table(spark, RATINGS_SCHEMA, [*enumerate(grades), *edge_case_ratings])


@pytest.fixture(scope="module")
def model(rated):
    return train_quality_model(*rated)


def test_fit_recovers_known_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = np.array([1.5, -2, 0])
    thresholds = np.array([-2, 0.5, 1])
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    row_indices, feature_indices = np.indices(features.shape).reshape(2, -1)
    fitted_params = fit_cumulative_link(
        (row_indices, feature_indices, features.ravel()),
        3,
        levels,
        penalty=0,
        steps=200,
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        np.r_[weights, thresholds], abs=0.08
    )


def test_predicts_grades_for_unseen_texts(spark, model):
    unseen_df = documents(
        spark, [generate_graded_text(1000 + grade, grade) for grade in (1, 3, 5)]
    )
    actual = rows(grade_documents(unseen_df, model), "doc_id", "expected_grade", "keep")
    assert actual == [
        (n, pytest.approx(grade, abs=0.3), grade == 5)
        for n, grade in enumerate((1, 3, 5))
    ]
    assert rows(grade_documents(unseen_df, model, min_grade=2), "doc_id", "keep") == [
        (0, False),
        (1, True),
        (2, True),
    ]


def test_keep_rates_on_held_out_sample_documents(spark, data_dir):
    sf_dir = data_dir / "sf0.1"
    docs = queries.read_table(spark, sf_dir, "documents")
    ratings_df = queries.labels_to_ratings(queries.read_table(spark, sf_dir, "labels"))
    model = train_quality_model(docs, ratings_df.filter("doc_id % 4 > 0"))
    counts = row_counts(
        grade_documents(
            docs.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id"), model
        ),
        "grade",
        "keep",
    )
    junk_keep_rate, toxic_keep_rate, clean_keep_rate = (
        counts[n, True] / (counts[n, True] + counts[n, False]) for n in range(3)
    )
    assert (
        junk_keep_rate <= 0.02 and toxic_keep_rate <= 0.08 and clean_keep_rate >= 0.995
    )


def test_training_respects_max_ratings_and_max_features(rated, monkeypatch):
    sample_sizes = []
    original_fit = quality.fit_cumulative_link
    monkeypatch.setattr(
        quality,
        "fit_cumulative_link",
        lambda *args: sample_sizes.append(len(args[2])) or original_fit(*args),
    )
    assert len(train_quality_model(*rated, max_ratings=80, max_features=3).weights) == 3
    assert 78 < sample_sizes[0] <= 80


def test_handles_edge_case_rows(spark, model):
    records = [
        (1, None),
        (2, ""),
        (3, "?!"),
        *[(None, generate_graded_text(7, 5))] * 2,
        (4, "la " * 500_000),
    ]
    result = grade_documents(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, records), "keep"), model
    )
    assert rows(result, "doc_id", "keep") == [(None, True)] * 2 + [
        (doc_id, False) for doc_id in (1, 2, 3, 4)
    ]
    assert row_counts(
        result.filter("doc_id < 4"), "expected_grade", "tail_probability"
    ) == {(1.0, 0.0): 3}
    assert_conflicting_columns_preserved(result)


def test_keeps_document_at_decision_threshold(spark):
    neutral_model = QualityModel(
        np.array([0, 1]), np.zeros(1), np.zeros(0, np.int32), np.zeros(0)
    )
    assert rows(
        grade_documents(documents(spark, ["text"]), neutral_model),
        "tail_probability",
        "keep",
    ) == [(0.5, True)]


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, True)), ([(0, 2)], (2.0, 1.0, True))]
)
def test_keeps_documents_when_ratings_are_insufficient(spark, ratings, expected):
    docs = documents(spark, ["some text"])
    model = train_quality_model(docs, table(spark, RATINGS_SCHEMA, ratings))
    assert rows(
        grade_documents(docs, model), "expected_grade", "tail_probability", "keep"
    ) == [expected]


def test_handles_empty_input(spark, stored):
    stored("labels", "doc_id long, quality int, toxic int", [(1, 1, 0), (2, None, 1)])
    assert (
        rows(queries.quality_grades(spark, stored("documents", DOCUMENTS_SCHEMA, [])))
        == []
    )
