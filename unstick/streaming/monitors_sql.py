"""DuckDB reference queries for the tests: each monitor's expected output after processing all input."""

from unstick.sources.tables_sql import IS_UNANSWERED, TRACKING

STREAM_REQUEST_RATES = f"""
SELECT time_bucket(INTERVAL 15 MINUTES, request_date) - to_minutes(minutes_back) AS window_start,
       subsystem_source, count(*) AS requests, count(*) FILTER ({IS_UNANSWERED}) AS unanswered
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM {TRACKING} WHERE request_date IS NOT NULL)
GROUP BY ALL
"""

STREAM_REQUEST_BURSTS = f"""
WITH gaps AS (
    SELECT *, request_date > lag(request_date) OVER (PARTITION BY third_party_number ORDER BY request_date)
                             + INTERVAL 30 MINUTES AS opens
    FROM {TRACKING} WHERE third_party_number IS NOT NULL AND request_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY third_party_number ORDER BY request_date) AS burst
    FROM gaps
)
SELECT third_party_number, min(request_date) AS first_date, max(request_date) AS last_date,
       count(*) AS requests, count(*) FILTER ({IS_UNANSWERED}) AS unanswered
FROM numbered GROUP BY third_party_number, burst HAVING count(*) >= 3
"""

STREAM_ANSWER_TIMEOUTS = """
SELECT * FROM (
    SELECT DISTINCT request_id, request_date, request_date + INTERVAL 24 HOURS AS deadline FROM request_tracking
) r
WHERE request_id IS NOT NULL AND deadline <= TIMESTAMP '2024-01-31 12:00:00'
  AND NOT EXISTS (
      SELECT 1 FROM bureau_answers a
      WHERE a.request_id = r.request_id AND answered_at BETWEEN request_date AND deadline
  )
"""
