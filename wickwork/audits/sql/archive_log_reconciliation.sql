WITH logged AS (
    SELECT symbol, start_time AS window_start, candle_id, total_trades
    FROM ${staged_candles}
    WHERE symbol IS NOT NULL AND start_time IS NOT NULL
)
SELECT
    symbol,
    window_start::DATE::TIMESTAMP AS trade_date,
    count(*) FILTER (num_trades IS NULL) AS log_only,
    count(*) FILTER (candle_id IS NULL) AS archive_only,
    count(*) FILTER (total_trades = num_trades) AS same_count,
    count(*) - log_only - archive_only - same_count AS other_count,
    coalesce(sum(total_trades), 0)::BIGINT AS log_trades,
    coalesce(sum(num_trades), 0)::BIGINT AS archive_trades
FROM logged FULL JOIN ${archive_candles} USING (symbol, window_start)
GROUP BY symbol, trade_date
