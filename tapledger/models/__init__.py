"""Forecasting, prediction and scoring models trained on tap data."""
