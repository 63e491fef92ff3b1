"""Reusable DataFrame operators: change-record handling, history, aggregation and data checks."""
