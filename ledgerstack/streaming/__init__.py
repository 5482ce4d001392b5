"""Structured Streaming jobs over the instalment change log."""
