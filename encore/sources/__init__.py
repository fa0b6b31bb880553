"""Readers for the raw inputs: Parquet tables, raw JSON lines, catalogue prefixes."""
