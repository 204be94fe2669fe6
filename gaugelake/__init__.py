"""A lakehouse for daily weather-station reports.

Raw CSV reports (Bronze) are cleaned into a Parquet table partitioned by month (Silver) and
aggregated into three small tables (Gold). ``jobs`` and ``streaming`` maintain those tables, and
``plans`` analyses them. All build on ``sources``, ``sinks``, ``operators`` and ``functions``.
"""
