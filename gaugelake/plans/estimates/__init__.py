"""Sketch-based approximate aggregations for tables too large to aggregate exactly at low cost."""
