WITH reports AS MATERIALIZED (SELECT *, row_number() OVER () AS report_no FROM ${progress_reports}),
sources AS (SELECT *, unnest(json_extract(document, '$.sources[*]')) AS source FROM reports),
topics AS (SELECT *, unnest(json_keys(source, '$.endOffset')) AS topic FROM sources),
partitions AS (
    SELECT *, unnest(json_keys(source, '/endOffset/' || topic)) AS partition_no FROM topics
),
offsets AS (
    SELECT
        *,
        json_extract(source, '/endOffset/' || topic || '/' || partition_no) AS reached,
        json_extract(source, '/latestOffset/' || topic || '/' || partition_no) AS latest
    FROM partitions
)
SELECT
    site, run_id, ts, topic,
    sum(greatest(latest::BIGINT - reached::BIGINT, 0))::BIGINT AS total_lag,
    max(greatest(latest::BIGINT - reached::BIGINT, 0)) AS worst_lag,
    count(*) AS partition_count
FROM offsets
WHERE json_type(reached) LIKE '%INT' AND json_type(latest) LIKE '%INT'
GROUP BY report_no, site, run_id, ts, topic
