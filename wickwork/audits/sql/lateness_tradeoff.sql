WITH candles AS (
    SELECT
        event_date,
        lateness_seconds,
        count(*) AS own_trades,
        count(*) FILTER (
            processing_timestamp
                >= date_trunc('minute', event_timestamp) + to_seconds(60 + lateness_seconds)
        ) AS lost
    FROM (
        SELECT *, unnest([0, 10, 30, 60, 120, 300, 900, 3600]) AS lateness_seconds
        FROM trade_archive
    )
    GROUP BY event_date, lateness_seconds, symbol, date_trunc('minute', event_timestamp)
)
SELECT
    event_date,
    lateness_seconds,
    sum(own_trades)::BIGINT AS trades,
    sum(lost)::BIGINT AS lost_trades,
    count(*) AS candles,
    count(*) FILTER (lost > 0 AND lost < own_trades) AS incomplete_candles,
    count(*) FILTER (lost = own_trades) AS missing_candles
FROM candles
GROUP BY event_date, lateness_seconds
