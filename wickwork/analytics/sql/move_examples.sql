SELECT
    symbol,
    window_start,
    window_start < '2025-04-01' AS is_training,
    lead(close_price) OVER series > close_price AS went_up,
    rsi_14 / 100 AS momentum,
    least(greatest(1000 * (close_price / sma_5 - 1), -5), 5) AS fast_distance,
    least(greatest(1000 * (close_price / sma_20 - 1), -5), 5) AS slow_distance
FROM ${technical_indicators}
WINDOW series AS (PARTITION BY symbol ORDER BY window_start)
QUALIFY NOT is_gap_filled AND NOT lead(is_gap_filled) OVER series
    AND close_price > 0 AND lead(close_price) OVER series > 0
    AND close_price != lead(close_price) OVER series
    AND sma_5 > 0 AND sma_20 > 0
