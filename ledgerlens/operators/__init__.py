"""Ledger operators: each takes DataFrames and returns a DataFrame, per scope."""
