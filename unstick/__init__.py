"""Replay, retry and reconcile customer registrations that are stuck waiting for a data bureau."""

from unstick.functions.policy import RetryPolicy
from unstick.session import build_session
from unstick.sources.runs import RunStore
from unstick.sources.tables import Tables

__all__ = ["RetryPolicy", "RunStore", "Tables", "build_session"]
