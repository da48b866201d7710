"""Structured Streaming operators and the restartable jobs built from them."""
