SELECT
    symbol,
    date_trunc('hour', window_start) AS hour_start,
    avg(rsi_14) / 100 AS momentum,
    count(*) FILTER (close_price - sma_20 > 1e-9 * greatest(abs(close_price), abs(sma_20)))
        / count(*) AS trend_share,
    count(*) / 60 AS activity
FROM ${technical_indicators}
WHERE NOT is_gap_filled
GROUP BY symbol, hour_start
