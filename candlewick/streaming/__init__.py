"""Structured Streaming jobs: closed bars from ticks, continuous candle
loading and retraining when new candles arrive."""
