"""Match the bureau's answer messages to their requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unstick.functions.predicates import all_not_null
from unstick.operators.joins import lookup
from unstick.operators.ordered import after, count_copies, with_running
from unstick.sources.schemas import STATUS_COLUMNS


def merge_answers(tracking: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the history with each status updated to its latest non-null value in `answers`.

    Answers are partial updates, so the two statuses are merged separately and are never reset to null. An
    answer without a timestamp counts as the oldest, and ties are broken by the highest answer id.
    """
    latest_statuses = answers.groupBy("request_id").agg(
        *(
            F.expr(
                f"max(if({status} IS NULL, NULL, struct(answered_at, answer_id, {status}))).{status}"
            ).alias(f"answered_{status}")
            for status in STATUS_COLUMNS
        )
    )
    return (
        lookup(tracking, latest_statuses, ["request_id"])
        .withColumns(
            {
                status: F.coalesce(f"answered_{status}", status)
                for status in STATUS_COLUMNS
            }
        )
        .select(*tracking.columns)
    )


def find_unmatched_answers(tracking: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the distinct answers that match no request in the history, each with a `reason`."""
    return (
        lookup(
            answers, tracking.select("request_id").distinct(), ["request_id"], "anti"
        )
        .distinct()
        .selectExpr(
            "*",
            "if(request_id IS NULL, 'no_request_id', 'unknown_request_id') AS reason",
        )
    )


def with_subsequent_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Return distinct requests with a non-null id and date, summarizing the answers to that id on or after that date.

    Adds `first_answered_at` (the earliest answer time) and `answers` (the answer row count); both are null if
    there are no answers. Resends reuse request ids, so joining on the id would pair every send with every answer.
    Instead, both are unioned into one timeline per id, and each request aggregates over the rows that follow it.
    """
    # A scan task buffers its whole file split for the shuffle, so requests and answers share one timestamp column.
    request_events = requests.selectExpr("*", "false AS is_answer")
    answer_events = answers.selectExpr(
        "request_id", "answered_at AS request_date", "true AS is_answer"
    )
    timeline = request_events.unionByName(
        answer_events, allowMissingColumns=True
    ).filter(all_not_null("request_id", "request_date"))
    tie_breakers = [
        column
        for column in requests.columns
        if column not in ("request_id", "request_date")
    ]
    windowed = with_running(
        timeline,
        ["request_id"],
        ["request_date", "is_answer", *tie_breakers],
        collapse=count_copies,
        first_answered_at=after(F.min, F.expr("if(is_answer, request_date, NULL)")),
        answers=after(F.sum, F.expr("if(is_answer, copies, NULL)")),
    )
    return windowed.filter("NOT is_answer").drop("is_answer", "copies")
