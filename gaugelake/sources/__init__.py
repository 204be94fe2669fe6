"""Readers for raw CSV files and the input tables."""
