"""Forecasting, classification and scoring models trained on historical data."""
