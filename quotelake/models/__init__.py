"""Models trained on the quote history: forecasts, segments and anomaly scores."""
