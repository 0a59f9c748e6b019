WITH matched AS (
    SELECT
        *,
        regexp_extract(
            bean,
            '(?s)^metrics<name=spark\.driver\.spark\.streaming\.([^.]+)\.([^,].*)><>Value$',
            ['run_id', 'rest']
        ) AS part
    FROM bean_readings
),
named AS (
    SELECT
        *,
        CASE
            WHEN starts_with(part.rest, 'inputRate-total') THEN 'input_rate'
            WHEN starts_with(part.rest, 'processingRate-total') THEN 'processing_rate'
            WHEN starts_with(part.rest, 'latency') THEN 'latency'
            WHEN starts_with(part.rest, 'states-rowsTotal') THEN 'state_rows_total'
            WHEN starts_with(part.rest, 'states-usedBytes') THEN 'state_used_bytes'
            ELSE 'other'
        END AS suffix
    FROM matched
)
SELECT
    site, instance, ts,
    'spark_streaming_' || suffix AS metric,
    part.run_id,
    if(suffix = 'other', split_part(part.rest, ',', 1), NULL) AS label_metric,
    reading
FROM named
WHERE part.run_id != ''
