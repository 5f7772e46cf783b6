"""Estimators trained on trips: tariffs, predictions, forecasts, clusters and anomaly scores."""
