"""Reusable DataFrame transformations that keep tasks balanced under heavy key skew."""
