"""Queries over the landed tables, grouped by domain."""
