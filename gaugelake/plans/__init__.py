"""Analyses, grouped by topic.

Each has a DataFrame transformation, which also works on persisted Silver, and an entry point taking
``(spark, tables_dir)`` that runs it on the input tables. The ``.sql`` file of the same name is an
independent reference implementation in DuckDB SQL, used by the tests.
"""
