"""Summaries, percentiles and anomaly detection over the stored time series."""
