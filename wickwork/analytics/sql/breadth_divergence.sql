WITH minutes AS (
    SELECT
        window_start, close_price, market_sentiment_state,
        lag(close_price) OVER (ORDER BY window_start) AS close_before,
        lag(market_breadth_pct) OVER (ORDER BY window_start) AS breadth_before,
        market_breadth_pct AS breadth_now
    FROM ${market_breadth}
    JOIN ${continuous_candles} USING (window_start)
    WHERE symbol = 'ORVUDL'
)
SELECT
    window_start, (close_price - close_before) / close_before AS leader_return,
    breadth_before, breadth_now, market_sentiment_state
FROM minutes
WHERE close_price > close_before AND close_before > 0 AND breadth_now < breadth_before
