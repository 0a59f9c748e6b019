WITH timely AS (
    SELECT
        *,
        date_trunc('minute', event_timestamp) AS window_start,
        time_bucket(INTERVAL 10 SECOND, processing_timestamp) + INTERVAL 10 SECOND AS own_batch
    FROM trade_archive
    WHERE processing_timestamp < window_start + INTERVAL 2 MINUTE
)
SELECT
    symbol, window_start, batch_end,
    first(price ORDER BY event_timestamp, processing_timestamp, price) AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY event_timestamp, processing_timestamp, price) AS close,
    sum(quantity) AS volume,
    count(*) AS num_trades
FROM (SELECT DISTINCT symbol, window_start, own_batch AS batch_end FROM timely)
JOIN timely USING (symbol, window_start)
WHERE own_batch <= batch_end
GROUP BY symbol, window_start, batch_end
