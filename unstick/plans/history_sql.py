"""DuckDB reference queries that give the expected output of the history jobs in tests."""

from unstick.plans.sweeps_sql import DAILY_SWEEP_RUN
from unstick.sources.tables_sql import ANSWERS, IS_UNANSWERED, TRACKING


def _build_merged_status_sql(status_column: str) -> str:
    return f"""coalesce((
        SELECT a.{status_column} FROM {ANSWERS} a WHERE a.request_id = t.request_id AND a.{status_column} IS NOT NULL
        ORDER BY answered_at DESC NULLS LAST, answer_id DESC LIMIT 1
    ), t.{status_column}) AS {status_column}"""


MERGE_BUREAU_ANSWERS = f"""
SELECT * REPLACE ({_build_merged_status_sql("status_higienizacao")}, {_build_merged_status_sql("status_receita_federal")}) FROM {TRACKING} t
"""

RECORD_RESENDS = f"""
SELECT * FROM {TRACKING}
UNION ALL
SELECT request_id, third_party_number, third_party_type, TIMESTAMP '2024-01-31 12:00:00', subsystem_source,
       NULL, NULL
FROM ({DAILY_SWEEP_RUN})
"""

STORE_TRACKING_BY_DAY = f"""
SELECT request_date::DATE AS request_day, count(*) AS row_count,
       count(*) FILTER ({IS_UNANSWERED}) AS unanswered, count(DISTINCT third_party_number) AS numbers
FROM {TRACKING} GROUP BY ALL
"""
