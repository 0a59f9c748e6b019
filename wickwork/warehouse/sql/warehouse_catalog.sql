WITH whole_log AS (SELECT * FROM candles_log)
SELECT unnest(if(table_name ~ '(raw|bronze).*', [1], [1, 2])) AS stage_no, * FROM (
    WITH candles_log AS (SELECT * FROM whole_log WHERE updated_at < '2025-04-04 11:45:30')
    SELECT * FROM ${published_names}
)
UNION ALL
SELECT unnest(if(table_name ~ '(raw|bronze).*', [2, 3], [3])), * FROM ${published_names}
