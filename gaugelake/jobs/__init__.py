"""Batch jobs that load, repair and publish the lakehouse tables. Each is safe to rerun."""
