"""candlewick: market price series on Spark.

Builds price bars from ticks, loads them incrementally into a keyed candle
store, marks and fills gaps, derives lag and calendar features, fits and
backtests forecasting models and ranks models and their up/down signals.
Every operator is a DataFrame -> DataFrame function over many series at once.
"""

__all__ = ["session"]
