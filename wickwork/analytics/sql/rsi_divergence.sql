WITH swings AS (
    SELECT
        *,
        CASE
            WHEN close_price > max(close_price) OVER earlier
                AND close_price >= max(close_price) OVER later THEN 1
            WHEN close_price < min(close_price) OVER earlier
                AND close_price <= min(close_price) OVER later THEN -1
        END AS direction
    FROM ${technical_indicators}
    WHERE NOT is_gap_filled AND close_price > 0
    WINDOW
        earlier AS (
            PARTITION BY symbol ORDER BY window_start
            RANGE BETWEEN INTERVAL 3 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
        ),
        later AS (
            PARTITION BY symbol ORDER BY window_start
            RANGE BETWEEN INTERVAL 1 MINUTE FOLLOWING AND INTERVAL 3 MINUTE FOLLOWING
        )
)
SELECT
    symbol,
    window_start,
    if(direction = 1, 'bearish', 'bullish') AS divergence,
    close_price,
    rsi_14,
    lag(window_start) OVER alike AS previous_swing,
    lag(close_price) OVER alike AS previous_close,
    lag(rsi_14) OVER alike AS previous_rsi,
    window_start + INTERVAL 4 MINUTE AS confirmed_at
FROM swings
WINDOW alike AS (PARTITION BY symbol, direction ORDER BY window_start)
QUALIFY previous_swing >= window_start - INTERVAL 1 HOUR
    AND direction * (close_price - previous_close) > 0
    AND direction * (previous_rsi - rsi_14) > 1e-9 * greatest(rsi_14, previous_rsi)
