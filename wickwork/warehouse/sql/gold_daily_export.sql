WITH exported (table_name, date_filtered, row_count, column_count) AS (
    SELECT 'dim_symbols', false, count(*), 6 FROM ${dim_symbols}
    UNION ALL
    SELECT 'technical_analysis', true, count(*), 22
    FROM ${technical_analysis} WHERE trade_date = '2025-04-03'
    UNION ALL
    SELECT 'market_breadth', true, count(*), 10
    FROM ${market_breadth} WHERE trade_date = '2025-04-03'
    UNION ALL
    SELECT 'periodic_performance', true, count(*), 17
    FROM ${periodic_performance} WHERE trade_date = '2025-04-03'
)
SELECT
    table_name, 'dt=2025-04-03/gold/' || table_name AS snapshot_path,
    date_filtered, row_count, column_count
FROM exported
WHERE row_count > 0
