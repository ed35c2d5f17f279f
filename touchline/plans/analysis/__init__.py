"""Analytical queries for additional tables and records over the current season and the archive."""
