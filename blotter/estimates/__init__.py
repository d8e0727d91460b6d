"""Approximate aggregations that use mergeable sketches to avoid a full-table shuffle."""
