WITH reports AS ${progress_reports},
plain AS (
    SELECT
        site, run_id, ts,
        unnest(['input_rate', 'processing_rate', 'latency']) AS metric,
        unnest(json_extract(document, [
            '$.inputRowsPerSecond', '$.processedRowsPerSecond', '$.durationMs.triggerExecution'
        ])) AS item
    FROM reports
),
summed AS (
    SELECT
        site, run_id, ts,
        unnest(['state_rows_total', 'state_used_bytes', 'dropped_rows']) AS metric,
        unnest([
            json_extract(document, '$.stateOperators[*].numRowsTotal'),
            json_extract(document, '$.stateOperators[*].memoryUsedBytes'),
            json_extract(document, '$.stateOperators[*].numRowsDroppedByWatermark')
        ]) AS items
    FROM reports
    WHERE json_type(document, '$.stateOperators') = 'ARRAY'
),
samples AS (
    SELECT site, run_id, ts, metric, try_cast(item::VARCHAR || '' AS DOUBLE) AS reading FROM plain
    UNION ALL
    SELECT
        site, run_id, ts, metric,
        coalesce(list_sum([try_cast(item::VARCHAR || '' AS DOUBLE) FOR item IN items]), 0)
    FROM summed
    UNION ALL
    SELECT
        site, run_id, ts, 'watermark_ms',
        epoch_ms(try_cast(document ->> '$.eventTime.watermark' AS TIMESTAMP))
    FROM reports
)
SELECT * FROM samples WHERE reading IS NOT NULL
