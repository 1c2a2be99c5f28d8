"""Structured Streaming jobs over a landing folder of ledger delivery files."""
