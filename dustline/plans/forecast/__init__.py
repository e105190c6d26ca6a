"""Forecasting from historical levels: data preparation and model training, persistence and evaluation."""
