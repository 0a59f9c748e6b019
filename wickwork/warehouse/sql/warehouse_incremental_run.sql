WITH whole_log AS (SELECT * FROM candles_log)
SELECT 1 AS load_no, * FROM (
    WITH candles_log AS (SELECT * FROM whole_log WHERE updated_at < '2025-03-20 00:00:00')
    SELECT * FROM ${model_summaries}
)
UNION ALL
SELECT 2, * FROM (
    WITH candles_log AS (SELECT * FROM whole_log WHERE updated_at < '2025-04-04 11:45:30')
    SELECT * FROM ${model_summaries}
)
UNION ALL
SELECT 3, * FROM ${model_summaries}
