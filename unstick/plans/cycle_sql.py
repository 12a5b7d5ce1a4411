"""DuckDB reference query for the expected output of the daily cycle, used in tests."""

from unstick.plans.history_sql import MERGE_BUREAU_ANSWERS
from unstick.plans.intake_sql import UPSERT_CUSTOMER_FEED
from unstick.plans.sweeps_sql import DAILY_SWEEP_RUN

# The inner CTEs shadow the two input tables with their refreshed versions.
REFRESH_AND_SWEEP = f"""
WITH upserted AS MATERIALIZED ({UPSERT_CUSTOMER_FEED}), merged AS MATERIALIZED ({MERGE_BUREAU_ANSWERS})
SELECT * FROM (
    WITH staged_customers AS (SELECT * FROM upserted), request_tracking AS (SELECT * FROM merged)
    SELECT * FROM ({DAILY_SWEEP_RUN})
)
"""
