"""The candle warehouse: bronze, silver and gold models, and the jobs that maintain them."""
