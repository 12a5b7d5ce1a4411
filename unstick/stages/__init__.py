"""Diagnostic stages that run each replay and sweep rule in isolation, to trace where a row was kept or dropped.

The stages call the same functions and operators as the jobs, so their output reflects actual job behaviour.
"""
