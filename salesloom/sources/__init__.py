"""Batch and streaming readers for the Parquet and CSV input tables."""
