WITH whole_log AS (SELECT * FROM candles_log)
SELECT *, bool_and(passed) OVER (PARTITION BY run_no) AS warehouse_passed
FROM (
    SELECT 1 AS run_no, * FROM (
        WITH candles_log AS (SELECT * FROM whole_log WHERE updated_at < '2025-03-20 00:00:00')
        SELECT * FROM ${warehouse_quality_suite}
    )
    UNION ALL
    SELECT 2, * FROM (
        WITH candles_log AS (SELECT * FROM whole_log WHERE updated_at < '2025-04-04 11:45:30')
        SELECT * FROM ${warehouse_quality_suite}
    )
    UNION ALL
    SELECT unnest([3, 4]), * FROM ${warehouse_quality_suite}
)
