"""Statistical models fitted to station time series."""
