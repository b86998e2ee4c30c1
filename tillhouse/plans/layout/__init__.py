"""Alternatives to indexes for Parquet: sorted copies, partitioning and bitmap tables."""
