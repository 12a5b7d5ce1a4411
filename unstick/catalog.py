"""Job registry that the CLI uses to look up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from unstick.models import answer_delay, forecast, no_answer
from unstick.plans import (
    casework,
    cycle,
    delivery,
    dispatch,
    history,
    intake,
    replays,
    sweeps,
)
from unstick.reports import (
    blind_spots,
    bureau,
    cases,
    estimates,
    queues,
    registrations,
    trails,
)
from unstick.stages import input_stages, replay_stages, sweep_stages
from unstick.streaming import monitors, outboxes, state

Job = Callable[..., DataFrame]

SECTIONS = {
    "Support": (dispatch, replays, casework, delivery),
    "Sweeps": (sweeps, cycle),
    "Loads": (intake, history),
    "Reports": (queues, blind_spots, cases, registrations, bureau, trails, estimates),
    "Streams": (outboxes, state, monitors),
    "Models": (no_answer, answer_delay, forecast),
    "Stages": (input_stages, replay_stages, sweep_stages),
}


def get_section_jobs(section: str) -> dict[str, Job]:
    """Return the jobs defined in a section's modules, keyed by name.

    A job is a public function whose parameters start with (spark, source) and that returns a DataFrame.
    """
    return {
        name: function
        for module in SECTIONS[section]
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for section in SECTIONS
        for name, job in get_section_jobs(section).items()
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return (
        takes_source
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith("_")
    )
