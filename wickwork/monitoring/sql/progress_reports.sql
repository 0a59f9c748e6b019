WITH documents AS (
    SELECT site, if(json_valid(report), report, 'null')::JSON AS document
    FROM (SELECT DISTINCT site, report FROM stream_progress)
)
SELECT
    site,
    document ->> '$.runId' AS run_id,
    try_cast(document ->> '$.timestamp' AS TIMESTAMP) AS ts,
    document
FROM documents
WHERE json_type(document, '$.runId') = 'VARCHAR' AND ts IS NOT NULL
