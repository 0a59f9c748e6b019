WITH candles AS (
    SELECT
        symbol, window_start AS start_time, count(*) AS versions,
        count(DISTINCT [batch_id]) AS batches, max(num_trades) AS most_trades
    FROM candles_log
    GROUP BY symbol, window_start
)
SELECT
    symbol,
    start_time::DATE::TIMESTAMP AS trade_date,
    sum(versions)::BIGINT AS log_rows,
    count(*) AS candles,
    sum(versions - batches)::BIGINT AS replayed_rows,
    max(versions) AS most_versions,
    count(*) FILTER (total_trades < most_trades) AS shrunken_candles,
    coalesce(sum(most_trades - total_trades), 0)::BIGINT AS lost_trades
FROM candles JOIN ${staged_candles} USING (symbol, start_time)
GROUP BY symbol, trade_date
