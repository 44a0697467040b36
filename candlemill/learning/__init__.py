"""Models trained on the stored history: forecasts, clusters, factors and anomaly scores."""
