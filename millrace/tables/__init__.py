"""Catalog tables: declaration, loads, overwrites, partitions, buckets, statistics and audits."""
