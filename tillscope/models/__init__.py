"""Customer models: clustering and 90-day forecasts."""
