"""Estimates and models trained on the star schema's sales data."""
