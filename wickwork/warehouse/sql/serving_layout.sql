SELECT
    'technical_analysis' AS table_name, trade_date, count(*) AS row_count,
    count(DISTINCT symbol) AS symbol_count,
    min(window_start) AS first_minute, max(window_start) AS last_minute
FROM ${technical_analysis}
GROUP BY trade_date
UNION ALL
SELECT 'market_breadth', trade_date, count(*), NULL, min(window_start), max(window_start)
FROM ${market_breadth}
GROUP BY trade_date
UNION ALL
SELECT 'periodic_performance', trade_date, count(*), count(DISTINCT symbol), NULL, NULL
FROM ${periodic_performance}
GROUP BY trade_date
