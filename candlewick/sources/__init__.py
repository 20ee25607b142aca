"""Readers and writers: source tables, bar exports, the candle store, SQL databases and reports."""
