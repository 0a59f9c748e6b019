SELECT
    symbol,
    window_start,
    row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS point_no,
    open_price AS open, highest_price AS high, lowest_price AS low, close_price AS close,
    trade_volume AS volume, sma_5, sma_20, rsi_14
FROM ${technical_indicators}
WHERE window_start BETWEEN '2025-04-04 11:00:00' AND '2025-04-04 12:00:00'
