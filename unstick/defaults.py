"""Default job arguments, fixed so that a job called with only its input is reproducible.

Jobs never read the system clock. Scheduled runs pass their own policy, as the CLI does.
"""

from datetime import date, datetime

from unstick.functions.policy import RetryPolicy

POLICY = RetryPolicy(now=datetime(2024, 1, 31, 12))
CASE = "CASE-1"
RECOVERY_CASE = "CASE-RECOVERY"
REPORT_START = date(2023, 11, 1)
TRAIN_BEFORE = date(2024, 1, 15)
