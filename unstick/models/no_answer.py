"""Predict the probability that a request goes unanswered."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions.predicates import all_not_null, is_unanswered
from unstick.functions.times import timestamp_literal
from unstick.models.training import (
    FEATURES,
    REQUEST_COLUMNS,
    fit_or_load_model,
    with_features,
    with_prediction,
)
from unstick.operators.joins import lookup
from unstick.operators.ordered import before, with_running_range_partitioned
from unstick.sources.runs import RunStore
from unstick.sources.schemas import TRACKING, Table
from unstick.sources.tables import Source, open_tables

NUMBER_EFFECTS = Table(
    "no_answer_number_effects", {"third_party_number": "string", "effect": "double"}
)
SCORES = Table(
    "no_answer_scores", {**REQUEST_COLUMNS, "unanswered": "boolean", "risk": "double"}
)
QUALITY = Table(
    "no_answer_quality",
    {
        "scored_rows": "bigint",
        "unanswered": "bigint",
        "roc_auc": "double",
        "brier": "double",
    },
)

# Prior precision (inverse variance) of the per-tax-number effects, in log-odds. Higher values increase shrinkage.
_EFFECT_PRECISION = 1.0


def predict_no_answer(
    spark: SparkSession,
    source: Source,
    *,
    train_before: date = defaults.TRAIN_BEFORE,
    score_before: date = defaults.POLICY.days_ago(1),
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Train on requests before `train_before` and score later ones with their `risk` of going unanswered.

    The model is a logistic regression on sender, type, hour and tax number format, plus a random intercept per
    tax number. Requests on or after `score_before` are excluded, as they may still be answered.
    Publishes the tax number effects, the scores and their quality metrics.
    """
    tracking = open_tables(spark, source, check=[TRACKING]).read(TRACKING)
    requests = with_features(
        tracking.select(*REQUEST_COLUMNS, is_unanswered().alias("unanswered"))
    )
    is_training = F.col("request_date") < timestamp_literal(train_before)

    run = RunStore(spark, out_dir).run(run_id)
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-3, tol=1e-5, family="binomial"
    )
    model = fit_or_load_model(
        run, regression, _aggregate_training_data(requests.filter(is_training))
    )
    log_odds = vector_to_array(F.col("rawPrediction"))[1].alias("log_odds")
    scored = with_prediction(
        requests.filter(F.col("request_date") < timestamp_literal(score_before)),
        model,
        log_odds,
    )
    run.write({NUMBER_EFFECTS: _fit_number_effects(scored.filter(is_training))})
    run.write(
        {SCORES: _with_risk(scored.filter(~is_training), run.read(NUMBER_EFFECTS))}
    )
    run.save("quality", lambda: {QUALITY: quality(run.read(SCORES))})
    return run.publish().read(SCORES)


def quality(scores: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC (ties count as half) and the Brier score."""
    counts_by_risk = scores.groupBy("risk").agg(
        F.count_if("unanswered").alias("failed"),
        F.expr("count_if(NOT unanswered) AS answered"),
    )
    ranked = with_running_range_partitioned(
        counts_by_risk, [], ["risk"], answered_below=before(F.sum, "answered")
    )
    return ranked.selectExpr(
        "coalesce(sum(failed + answered), 0) AS scored_rows",
        "coalesce(sum(failed), 0) AS unanswered",
        "try_divide(sum(failed * (coalesce(answered_below, 0) + answered / 2)),"
        " double(sum(failed)) * sum(answered)) AS roc_auc",
        "sum(failed * pow(1 - risk, 2) + answered * pow(risk, 2)) / sum(failed + answered) AS brier",
    )


def _aggregate_training_data(training: DataFrame) -> DataFrame:
    label = F.col("unanswered").cast("double").alias("label")
    counts = training.groupBy(*FEATURES, label).agg(F.count("*").alias("weight"))
    # Add one featureless pseudo-observation per class to keep the odds finite if the history lacks either or both.
    prior = training.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS weight"
    )
    return counts.unionByName(prior, allowMissingColumns=True)


def _fit_number_effects(training: DataFrame) -> DataFrame:
    """Estimate a random intercept per tax number with one Newton step on observed versus expected failures.

    The sums use decimals so that they do not depend on task completion order.
    """
    return (
        training.filter(all_not_null("third_party_number"))
        .withColumn(
            "expected", F.expr("CAST(1 / (1 + exp(-log_odds)) AS DECIMAL(7, 6))")
        )
        .groupBy("third_party_number")
        .agg(
            F.expr("double(count_if(unanswered) - sum(expected)) AS excess"),
            F.expr("double(sum(expected * (1 - expected))) AS variance"),
        )
        .withColumn("effect", F.col("excess") / (F.col("variance") + _EFFECT_PRECISION))
    )


def _with_risk(requests: DataFrame, number_effects: DataFrame) -> DataFrame:
    risk = F.expr("round(1 / (1 + exp(-log_odds - coalesce(effect, 0))), 6)")
    return lookup(requests, number_effects, ["third_party_number"]).withColumn(
        "risk", risk
    )
