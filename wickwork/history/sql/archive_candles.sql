SELECT
    symbol,
    date_trunc('minute', event_timestamp) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    first(price ORDER BY event_timestamp, processing_timestamp, price) AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY event_timestamp, processing_timestamp, price) AS close,
    sum(quantity) AS volume,
    count(*) AS num_trades
FROM trade_archive
GROUP BY symbol, window_start
