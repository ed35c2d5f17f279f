"""Metrics for each dashboard page."""
