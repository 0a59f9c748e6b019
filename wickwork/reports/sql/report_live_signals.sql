SELECT
    symbol,
    window_start,
    row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS rank_no,
    close_price, signal_rsi, trend_direction, trade_recommendation
FROM ${technical_analysis}
QUALIFY rank_no <= 10
