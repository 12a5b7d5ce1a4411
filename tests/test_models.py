"""Evaluate the models on holdout weeks excluded from training."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, row_counts, request, rows, run_sql
from unstick import RunStore, Tables
from unstick.models import answer_delay, no_answer
from unstick.models.forecast import forecast_unanswered_requests
from unstick.sources.schemas import ANSWERS, TRACKING
from unstick.sources.tables_sql import IS_UNANSWERED
from unstick.sources.tables_sql import TRACKING as TRACKING_SQL

REQUESTS_SQL = f"(SELECT * EXCLUDE (status_higienizacao, status_receita_federal), {IS_UNANSWERED} AS unanswered"
REQUESTS_SQL += f" FROM {TRACKING_SQL})"
SCORED_REQUESTS_SQL = f"SELECT * FROM {REQUESTS_SQL} WHERE request_date::DATE BETWEEN '2024-01-15' AND '2024-01-29'"
DELAYS_SQL = f"""(
    SELECT r.* EXCLUDE (unanswered), min(answered_at) AS first_answer,
           min(epoch_us(answered_at) - epoch_us(request_date)) // 1000000 AS actual_seconds
    FROM {REQUESTS_SQL} r LEFT JOIN bureau_answers a ON a.request_id = r.request_id AND answered_at >= request_date
    WHERE r.request_id IS NOT NULL AND request_date IS NOT NULL GROUP BY ALL
)"""
HOLDOUT_DELAYS_SQL = f"SELECT * EXCLUDE (first_answer) FROM {DELAYS_SQL} WHERE request_date >= '2024-01-15'"


@pytest.fixture(scope="module")
def sample(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def other_future(spark, sample):
    """Return the sample tables, repartitioned and with all outcomes after the training cutoff altered."""
    tables = Tables(spark, sample)
    status = F.expr("if(request_date >= '2024-01-15', 'OK', status_higienizacao)")
    return tables.replacing(
        request_tracking=tables.stored(TRACKING)
        .withColumn("status_higienizacao", status)
        .repartition(5),
        bureau_answers=tables.stored(ANSWERS)
        .where("answered_at < '2024-01-15'")
        .repartition(3),
    )


def test_risk_model_ranks_unanswered_requests_first_without_label_leakage(
    spark, sample, other_future, out_dir
):
    scores_df = no_answer.predict_no_answer(spark, sample, out_dir=out_dir)
    assert_matches_sql(scores_df.drop("risk"), SCORED_REQUESTS_SQL, sample)

    pdf = scores_df.toPandas()
    positives = pdf.unanswered.sum()
    negatives = (~pdf.unanswered).sum()
    roc_auc = (
        pdf.risk.rank()[pdf.unanswered].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert roc_auc >= 0.68
    assert RunStore(spark, out_dir).read(
        no_answer.QUALITY
    ).first().roc_auc == pytest.approx(roc_auc)
    assert row_counts(
        no_answer.predict_no_answer(spark, other_future).drop("unanswered")
    ) == row_counts(scores_df.drop("unanswered"))


def test_delay_model_beats_mean_baseline_without_label_leakage(
    spark, sample, other_future, out_dir
):
    scores_df = answer_delay.predict_answer_delay(spark, sample, out_dir=out_dir)
    assert_matches_sql(scores_df.drop("predicted_seconds"), HOLDOUT_DELAYS_SQL, sample)

    baseline = run_sql(
        f"SELECT avg(ln(1 + actual_seconds)) FROM {DELAYS_SQL} WHERE first_answer < '2024-01-15'",
        sample,
    )
    actual, predicted = np.log1p(
        rows(
            scores_df.dropna(subset="actual_seconds"),
            "actual_seconds",
            "predicted_seconds",
        )
    ).T
    msle = np.mean((actual - predicted) ** 2)
    assert msle <= 0.5 * np.mean((actual - baseline[0][0].as_py()) ** 2)
    assert RunStore(spark, out_dir).read(
        answer_delay.QUALITY
    ).first().squared_log_error == pytest.approx(msle)
    rescored_df = answer_delay.predict_answer_delay(spark, other_future)
    assert row_counts(rescored_df.drop("actual_seconds")) == row_counts(
        scores_df.drop("actual_seconds")
    )


@pytest.mark.parametrize("history", ["odd_rows", "none"])
def test_models_score_edge_case_and_unseen_requests(spark, given, odd_dir, history):
    unseen_requests = [
        request(),
        request(None, third_party_type=None, subsystem_source=None),
    ]
    input_dir = (
        odd_dir if history == "odd_rows" else given(request_tracking=unseen_requests)
    )

    risks_df = no_answer.predict_no_answer(spark, input_dir)
    assert_matches_sql(
        risks_df.where("risk BETWEEN 0 AND 1").drop("risk"),
        SCORED_REQUESTS_SQL,
        input_dir,
    )
    delays_df = answer_delay.predict_answer_delay(spark, input_dir).where(
        "predicted_seconds BETWEEN 0 AND 1e300"
    )
    assert_matches_sql(
        delays_df.drop("predicted_seconds"), HOLDOUT_DELAYS_SQL, input_dir
    )


def test_forecast_beats_mean_baseline_without_label_leakage(
    spark, sample, other_future
):
    counts_sql = f"SELECT third_party_type, request_date::DATE AS request_day, count(*) AS actual FROM {REQUESTS_SQL}"
    counts_sql += (
        " WHERE unanswered AND third_party_type IN ('CPF', 'CNPJ') GROUP BY ALL"
    )
    forecast_df = forecast_unanswered_requests(spark, sample)
    holdout_sql = f"SELECT * FROM ({counts_sql}) WHERE request_day BETWEEN '2024-01-15' AND '2024-01-21'"
    assert_matches_sql(forecast_df.drop("forecast"), holdout_sql, sample)

    baseline_sql = f"SELECT third_party_type, sum(actual) / 75 FROM ({counts_sql}) WHERE request_day < '2024-01-15' GROUP BY ALL"
    baseline = dict(row.values() for row in run_sql(baseline_sql, sample).to_pylist())
    forecasts = rows(forecast_df, "third_party_type", "actual", "forecast")
    assert sum(abs(actual - predicted) for _, actual, predicted in forecasts) < sum(
        abs(n - baseline[party_type]) for party_type, n, _ in forecasts
    )
    assert row_counts(
        forecast_unanswered_requests(spark, other_future).drop("actual")
    ) == row_counts(forecast_df.drop("actual"))


def test_forecast_preserves_weekly_seasonality_and_ignores_outage(spark, given):
    daily_counts = [4, 4, 4, 4, 4, 1, 0] * 3
    daily_counts[9] = 100
    history = [
        request(date=f"01-{day:02d} 10:00")
        for day, n in enumerate(daily_counts, start=1)
        for _ in range(n)
    ]
    monday = request(date="01-22 00:00")["request_date"].date()
    forecast_df = forecast_unanswered_requests(
        spark, given(request_tracking=history), first_day=monday
    )
    assert [row[-1] for row in rows(forecast_df)] == [4, 4, 4, 4, 4, 1, 0] + [0] * 7


def test_forecast_trains_on_full_history(spark, given):
    def run_forecast(daily_counts):
        days = (
            datetime(2023, 11, 1) + timedelta(offset)
            for offset, count in enumerate(daily_counts)
            for _ in range(count)
        )
        history = [request(request_date=day) for day in days]
        return rows(
            forecast_unanswered_requests(spark, given(request_tracking=history)),
            "forecast",
        )

    last_eight_weeks = [2] * 18 + [6] * 38
    assert run_forecast([1] * 19 + last_eight_weeks) != run_forecast(
        [9] * 19 + last_eight_weeks
    )
