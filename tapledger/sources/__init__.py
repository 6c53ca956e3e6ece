"""Readers for the input tables: Parquet, CSV sources and files delivered as raw lines."""
