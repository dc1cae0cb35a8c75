"""Regression model training, tuning, explainability and registration."""
