"""Analysis jobs that transform staged captures into the statistics time series."""
