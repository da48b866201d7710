"""Batch and streaming readers for Parquet tables and JSON Lines files."""
