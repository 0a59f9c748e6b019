SELECT
    symbol,
    count(*) FILTER (window_start > '2025-04-04 11:00:30') AS candle_count,
    count(*) FILTER (window_start > '2025-04-04 11:00:30' AND NOT is_gap_filled)
        AS real_candle_count,
    candle_count >= 58 AS is_complete
FROM ${continuous_candles}
GROUP BY symbol
