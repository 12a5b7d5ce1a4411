"""DuckDB reference queries used to test the bureau reports."""

from unstick.sources.tables_sql import IS_UNANSWERED, TRACKING

DAILY_ANSWER_RATES = f"""
WITH days AS (
    SELECT subsystem_source, request_date::DATE AS request_day, count(*) AS requests,
           count(*) FILTER (NOT {IS_UNANSWERED}) AS answered
    FROM {TRACKING} WHERE request_date IS NOT NULL GROUP BY ALL
)
SELECT *, answered / requests AS answer_rate,
       (SELECT sum(answered) / sum(requests) FROM days o
        WHERE o.subsystem_source IS NOT DISTINCT FROM d.subsystem_source
          AND o.request_day BETWEEN d.request_day - 7 AND d.request_day) AS lookback_rate
FROM days d
"""

DAILY_OUTSTANDING_REQUESTS = """
WITH sends AS (
    SELECT request_id, min(request_date) AS sent_at FROM request_tracking
    WHERE request_id IS NOT NULL AND request_date IS NOT NULL GROUP BY ALL
), requests AS (
    SELECT sent_at::DATE AS sent_day,
           (SELECT min(answered_at)::DATE FROM bureau_answers a
            WHERE a.request_id = sends.request_id AND answered_at >= sent_at) AS closed_day
    FROM sends
), calendar AS (
    SELECT unnest(generate_series(DATE '2023-11-01', DATE '2024-01-31', INTERVAL 1 DAY))::DATE AS report_day
)
SELECT report_day,
       count(*) FILTER (sent_day = report_day) AS sent, count(*) FILTER (closed_day = report_day) AS closed,
       count(*) FILTER (sent_day >= report_day - 7 AND coalesce(closed_day > report_day, true)) AS outstanding,
       count(*) FILTER (sent_day < report_day - 7 AND coalesce(closed_day > report_day, true)) AS expired
FROM calendar LEFT JOIN requests ON sent_day <= report_day GROUP BY ALL
"""

_ATTEMPTS = f"""(
    SELECT *, lead(request_date) OVER history AS next_date,
           count(*) FILTER (answered) OVER history - answered::INT AS answers_before
    FROM (
        SELECT third_party_number, request_date, NOT bool_and({IS_UNANSWERED}) AS answered FROM {TRACKING}
        WHERE third_party_number IS NOT NULL AND request_date IS NOT NULL GROUP BY ALL
    )
    WINDOW history AS (PARTITION BY third_party_number ORDER BY request_date)
)"""

UNANSWERED_STREAKS = f"""
SELECT third_party_number, min(request_date) AS first_date, max(request_date) AS last_date,
       count(*) AS attempts, last(next_date ORDER BY request_date) AS resolved_date
FROM {_ATTEMPTS} WHERE NOT answered GROUP BY third_party_number, answers_before HAVING count(*) >= 3
"""

RESEND_SUCCESS_BY_ATTEMPT = f"""
WITH placed AS (
    SELECT answered AS got_answer,
           row_number() OVER (PARTITION BY third_party_number, answers_before ORDER BY request_date) AS place
    FROM {_ATTEMPTS}
)
SELECT least(place - 1, 7)::INT AS failures_before, count(*) AS attempts,
       count(*) FILTER (got_answer) AS answered, answered / attempts AS answer_rate
FROM placed GROUP BY 1
"""

TOP_UNANSWERED_NUMBERS = f"""
SELECT subsystem_source,
       (row_number() OVER (PARTITION BY subsystem_source ORDER BY count(*) DESC, third_party_number))::INT AS place,
       third_party_number, count(*) AS unanswered, max(request_date) AS last_request_date
FROM {TRACKING} WHERE third_party_number IS NOT NULL AND {IS_UNANSWERED}
GROUP BY subsystem_source, third_party_number QUALIFY place <= 20
"""

BUREAU_OUTAGES = f"""
WITH hourly AS (
    SELECT date_trunc('hour', request_date) AS hour, third_party_number, {IS_UNANSWERED} AS failed
    FROM {TRACKING} WHERE request_date IS NOT NULL
), bad_hours AS (
    SELECT hour, hour - to_hours(row_number() OVER (ORDER BY hour)) AS outage FROM hourly
    GROUP BY hour HAVING count(*) >= 5 AND 4 * count(*) FILTER (failed) >= 3 * count(*)
)
SELECT min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at, count(*) AS requests,
       count(*) FILTER (failed) AS unanswered, count(DISTINCT third_party_number) FILTER (failed) AS numbers
FROM bad_hours JOIN hourly USING (hour) GROUP BY outage
"""
