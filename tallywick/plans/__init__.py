"""Skew-resistant query patterns: joins, ranking and lineage truncation."""
