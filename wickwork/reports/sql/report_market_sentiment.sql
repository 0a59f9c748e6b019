SELECT window_start, avg_market_rsi, market_sentiment_state
FROM ${market_breadth}
QUALIFY window_start = max(window_start) OVER ()
