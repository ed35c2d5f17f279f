"""Ratings, forecasts and similarity."""
