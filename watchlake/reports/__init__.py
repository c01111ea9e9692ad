"""Exact and approximate audience metrics for dashboards."""
