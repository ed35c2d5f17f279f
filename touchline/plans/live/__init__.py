"""Streaming views of the result feed, run until all available data is processed."""
