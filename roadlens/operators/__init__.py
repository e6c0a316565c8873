"""Reusable DataFrame operators: ranking, fan-out counting, deduplication
and graph components."""
