SELECT 'bronze' AS layer, 'staged_candles' AS model, count(*) AS row_count,
    sum(close_price) AS control_sum
FROM ${staged_candles}
UNION ALL
SELECT 'silver', 'continuous_candles', count(*), sum(close_price) FROM ${continuous_candles}
UNION ALL
SELECT 'silver', 'technical_indicators', count(*), sum(rsi_14) FROM ${technical_indicators}
UNION ALL
SELECT 'silver', 'daily_candles', count(*), sum(daily_close) FROM ${daily_candles}
UNION ALL
SELECT 'gold', 'dim_symbols', count(*), NULL FROM ${dim_symbols}
UNION ALL
SELECT 'gold', 'technical_analysis', count(*), sum(sma_20) FROM ${technical_analysis}
UNION ALL
SELECT 'gold', 'market_breadth', count(*), sum(total_market_volume) FROM ${market_breadth}
UNION ALL
SELECT 'gold', 'periodic_performance', count(*), sum(liquidity_avg_volume_7d)
FROM ${periodic_performance}
