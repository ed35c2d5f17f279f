"""Data tests and audits."""
