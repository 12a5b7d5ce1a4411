"""Predict the delay between a request and its answer."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions.times import seconds_between, timestamp_literal
from unstick.models.training import (
    FEATURES,
    REQUEST_COLUMNS,
    fit_or_load_model,
    with_features,
    with_prediction,
)
from unstick.operators.answers import with_subsequent_answers
from unstick.sources.runs import RunStore
from unstick.sources.schemas import ANSWERS, TRACKING, Table
from unstick.sources.tables import Source, create_single_row_df, open_tables
from unstick.sources.workspace import materialize

SCORES = Table(
    "answer_delay_scores",
    {**REQUEST_COLUMNS, "actual_seconds": "bigint", "predicted_seconds": "double"},
)
QUALITY = Table(
    "answer_delay_quality",
    {
        "scored_rows": "bigint",
        "answered": "bigint",
        "squared_log_error": "double",
        "log_variance": "double",
    },
)


def predict_answer_delay(
    spark: SparkSession,
    source: Source,
    *,
    train_before: date = defaults.TRAIN_BEFORE,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Train on requests answered before `train_before`, and predict the delay for those sent on or after it.

    Delays range from minutes to days, so the model is a linear regression of ln(1 + seconds) on sender, type,
    hour and tax ID format. Publishes the scores and their evaluation metrics.
    """
    tables = open_tables(spark, source, check=[TRACKING, ANSWERS])
    run = RunStore(spark, out_dir).run(run_id)

    def train_and_score() -> DataFrame:
        with_answers = with_subsequent_answers(
            tables.read(TRACKING).select(*REQUEST_COLUMNS), tables.read(ANSWERS)
        )
        delays = with_answers.withColumn(
            "actual_seconds", seconds_between("request_date", "first_answered_at")
        )
        requests = with_features(materialize(delays))
        training = requests.filter(
            F.col("first_answered_at") < timestamp_literal(train_before)
        )
        regression = LinearRegression(
            weightCol="weight", regParam=1e-3, tol=1e-5, solver="l-bfgs"
        )
        model = fit_or_load_model(run, regression, _aggregate_training_data(training))
        predicted_seconds = F.expr(
            "round(expm1(greatest(prediction, 0)), 3) AS predicted_seconds"
        )
        return with_prediction(
            requests.filter(F.col("request_date") >= timestamp_literal(train_before)),
            model,
            predicted_seconds,
        )

    run.save("scores", lambda: {SCORES: train_and_score()})
    run.write({QUALITY: quality(run.read(SCORES))})
    return run.publish().read(SCORES)


def quality(scores: DataFrame) -> DataFrame:
    """Return one row with the mean squared log error (MSLE) of the model and of the best constant baseline."""
    return scores.selectExpr(
        "count(*) AS scored_rows",
        "count(actual_seconds) AS answered",
        "avg(pow(log1p(actual_seconds) - log1p(predicted_seconds), 2)) AS squared_log_error",
        "var_pop(log1p(actual_seconds)) AS log_variance",
    )


def _aggregate_training_data(training: DataFrame) -> DataFrame:
    # Average as decimals so that the mean is deterministic regardless of task completion order.
    means = training.groupBy(*FEATURES).agg(
        F.expr("double(avg(CAST(log1p(actual_seconds) AS DECIMAL(8, 6)))) AS label"),
        F.expr("double(count(*)) AS weight"),
    )
    # Add a dummy zero-delay row with negligible weight so that fitting succeeds on an empty training set.
    return means.unionByName(
        create_single_row_df(training.sparkSession, label=0.0, weight=1e-6),
        allowMissingColumns=True,
    )
