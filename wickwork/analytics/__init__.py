"""Analytics on top of the warehouse: candle rollups, backtests, divergences and ML models."""
