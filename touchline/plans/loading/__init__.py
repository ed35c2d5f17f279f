"""Ingestion from the download log into the published raw table and marts."""
