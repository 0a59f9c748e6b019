SELECT
    symbol,
    epoch(TIMESTAMP '2025-04-04 12:00:30' - max(window_start)) AS lag_seconds,
    epoch(TIMESTAMP '2025-04-04 12:00:30' - max(window_start) FILTER (NOT is_gap_filled))
        AS real_lag_seconds
FROM ${continuous_candles}
GROUP BY symbol
