"""Productivity forecasts: model training, error analysis and explainability."""
