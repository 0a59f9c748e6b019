WITH batched AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, processing_timestamp) AS batch FROM trade_archive
),
watermarks AS (
    SELECT
        batch,
        max(max(event_timestamp)) OVER (
            ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 1 MINUTE AS watermark
    FROM batched
    GROUP BY batch
),
judged AS (
    SELECT *, date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE <= watermark AS dropped
    FROM batched JOIN watermarks USING (batch)
)
SELECT
    symbol, event_date, count(*) AS trades,
    count(*) FILTER (event_timestamp < watermark) AS late_trades,
    count(*) FILTER (dropped) AS dropped_trades,
    coalesce(sum(quantity) FILTER (dropped), 0) AS dropped_quantity
FROM judged
GROUP BY symbol, event_date
