"""Readers for the registry's inputs: Parquet tables, delimited files, JSON Lines and listings."""
