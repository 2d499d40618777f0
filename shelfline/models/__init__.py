"""Forecasting, classification and scoring models trained on the retail tables."""
