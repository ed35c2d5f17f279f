"""Backfills, season rollovers and corrections."""
