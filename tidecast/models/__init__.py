"""Forecasting models with distributed training and inference."""
