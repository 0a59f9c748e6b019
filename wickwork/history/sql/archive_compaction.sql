SELECT
    event_date, symbol, count(*) AS trades, sum(quantity) AS total_quantity,
    min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM trade_archive
GROUP BY event_date, symbol
