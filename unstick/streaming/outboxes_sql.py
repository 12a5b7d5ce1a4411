"""DuckDB reference queries for the tests: each append-only stream's expected output after processing all input."""

from unstick.plans.dispatch_sql import DISPATCH_COMMANDS
from unstick.plans.replays_sql import CONTRACTS_OF_ALL_CASES
from unstick.sources.tables_sql import ANSWERS, IS_UNANSWERED

STREAM_DISPATCH_COMMANDS = DISPATCH_COMMANDS

STREAM_ROUTE_CONTRACTS = CONTRACTS_OF_ALL_CASES

STREAM_INGEST_ANSWERS = f"""
SELECT DISTINCT * FROM {ANSWERS} WHERE request_id IS NOT NULL AND answered_at IS NOT NULL AND NOT {IS_UNANSWERED}
"""
