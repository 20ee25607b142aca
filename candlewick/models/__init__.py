"""Forecasting models fitted over many series at once."""
