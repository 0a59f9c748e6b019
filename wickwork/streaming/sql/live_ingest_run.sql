WITH trades AS (
    SELECT
        *,
        date_trunc('minute', event_time) AS window_start,
        processing_time < window_start + INTERVAL 2 MINUTE AS on_time
    FROM ${message_parse}
)
SELECT
    symbol,
    event_time::DATE AS event_date,
    count(*) AS archived_trades,
    sum(quantity) AS archived_quantity,
    count(DISTINCT window_start) FILTER (on_time) AS candle_minutes,
    count(*) FILTER (on_time) AS candle_trades,
    coalesce(sum(quantity) FILTER (on_time), 0) AS candle_volume
FROM trades
GROUP BY symbol, event_date
