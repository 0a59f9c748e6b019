WITH logged AS (
    SELECT
        symbol, start_time AS window_start,
        open_price AS open, highest_price AS high, lowest_price AS low, close_price AS close,
        trade_volume AS volume, total_trades AS num_trades
    FROM ${staged_candles}
    WHERE symbol IS NOT NULL AND start_time IS NOT NULL
)
SELECT *, 'log' AS origin FROM logged
UNION ALL
SELECT symbol, window_start, open, high, low, close, volume, num_trades, 'archive'
FROM ${archive_candles}
ANTI JOIN logged USING (symbol, window_start)
