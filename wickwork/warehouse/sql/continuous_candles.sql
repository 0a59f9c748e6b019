WITH used AS (
    SELECT * FROM ${staged_candles}
    WHERE symbol IS NOT NULL AND start_time = date_trunc('minute', start_time)
),
minutes AS (
    SELECT
        symbol,
        unnest(generate_series(
            min(start_time), (SELECT max(end_time) FROM used), INTERVAL 1 MINUTE
        )) AS start_time
    FROM used
    GROUP BY symbol
),
carried AS (
    SELECT
        *,
        last_value(close_price IGNORE NULLS) OVER (
            PARTITION BY symbol ORDER BY start_time
        ) AS last_close
    FROM minutes LEFT JOIN used USING (symbol, start_time)
)
SELECT
    md5(symbol || '-' || start_time::VARCHAR) AS candle_id,
    symbol,
    start_time::DATE::TIMESTAMP AS trade_date,
    start_time AS window_start,
    start_time + INTERVAL 1 MINUTE AS window_end,
    carried.candle_id IS NULL AS is_gap_filled,
    coalesce(open_price, last_close) AS open_price,
    coalesce(highest_price, last_close) AS highest_price,
    coalesce(lowest_price, last_close) AS lowest_price,
    last_close AS close_price,
    coalesce(trade_volume, 0) AS trade_volume,
    coalesce(total_trades, 0) AS total_trades
FROM carried
