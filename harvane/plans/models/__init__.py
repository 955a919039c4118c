"""Models: regressions, forecasts, classification, clustering and anomaly scores."""
