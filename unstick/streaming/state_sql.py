"""DuckDB reference queries for the tests: each state table's expected contents after processing all input."""

from unstick.sources.tables_sql import (
    CURRENT_CHANGES,
    IS_PENDING,
    IS_RESENDABLE,
    LATEST_TRACKING_ROWS,
)

STREAM_REQUEST_STATE = f"""
SELECT third_party_number, request_date, count(*) AS tied_rows,
       count(*) FILTER ({IS_RESENDABLE}) > 0 AS resendable, max(request_id) FILTER ({IS_RESENDABLE}) AS request_id
FROM {LATEST_TRACKING_ROWS} GROUP BY ALL
"""

STREAM_PENDING_CUSTOMERS = f"""
SELECT cliente_id, sistema_origem, org_id, cnpj, tipo_inscr, request_id, last_update_date, change_id
FROM {CURRENT_CHANGES} WHERE change_type = 'U' AND {IS_PENDING}
"""
