"""Read-only reports on the backlog, the support cases and the bureau."""
