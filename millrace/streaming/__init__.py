"""Continuous and incremental jobs: streaming aggregates, table merges and line ingest."""
