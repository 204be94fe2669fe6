"""Checks for data quality issues that the cleaning rules do not catch."""
