SELECT
    symbol, window_start, close_price, sma_5, sma_20, rsi_14,
    signal_rsi, trend_direction, trade_recommendation
FROM ${technical_analysis}
WHERE NOT is_gap_filled
QUALIFY window_start = max(window_start) OVER (PARTITION BY symbol)
