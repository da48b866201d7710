"""Batch jobs that read an input and write their tables under an output folder."""
