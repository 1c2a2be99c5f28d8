"""Table sources and sinks: Parquet tables, CSV export files, JSON output."""
