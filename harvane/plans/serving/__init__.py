"""Serving: time series lookups and their JSON serialisation."""
