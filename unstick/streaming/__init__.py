"""Structured Streaming jobs, each publishing one run per micro-batch."""
