"""DuckDB reference queries for the expected output of the by-case jobs, used in tests."""

from unstick.plans.dispatch_sql import DISPATCH_COMMANDS, REJECTED_CALLS
from unstick.plans.intake_sql import LOAD_WORKLIST_UPLOADS
from unstick.plans.sweeps_sql import DAILY_SWEEP_RUN

# The inner CTEs shadow the two input tables with the extended worklist and the selected commands.
REPLAY_UPLOADED_CASES = f"""
WITH loaded AS (SELECT * EXCLUDE (line_id, outcome) FROM ({LOAD_WORKLIST_UPLOADS}) WHERE outcome = 'loaded'),
     extended AS MATERIALIZED (FROM worklist UNION ALL FROM loaded),
     chosen AS MATERIALIZED (FROM support_commands WHERE chamado IN (SELECT comentario FROM loaded))
SELECT * FROM (
    WITH worklist AS (FROM extended), support_commands AS (FROM chosen)
    SELECT * FROM ({DISPATCH_COMMANDS})
)
"""

RUN_CASES_AND_SWEEPS = f"""
WITH dispatched AS MATERIALIZED ({DISPATCH_COMMANDS}), swept AS MATERIALIZED ({DAILY_SWEEP_RUN}), calls AS (
    SELECT command_id, ['messages', 'contracts', 'bureau'][opcao + 1] || '_by_case' AS job,
           (SELECT count(*) FROM dispatched d WHERE d.command_id = c.command_id) AS sent_rows
    FROM support_commands c WHERE chamado <> '' AND opcao IN (0, 1, 2)
    UNION ALL
    SELECT NULL, 'sweep_' || name, (SELECT count(*) FROM swept WHERE branch = name)
    FROM (SELECT unnest(['customer_cnpj', 'customer_cpf', 'establishment']) AS name)
)
SELECT calls.*, error_code
FROM calls LEFT JOIN ({REJECTED_CALLS}) r ON r.job = calls.job AND r.command_id IS NOT DISTINCT FROM calls.command_id
"""
