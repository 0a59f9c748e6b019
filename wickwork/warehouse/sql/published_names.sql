SELECT 'raw.candles_log' AS table_name, false AS is_view, count(*) AS row_count,
    NULL::DOUBLE AS control_sum, max(window_start) AS newest_time
FROM candles_log
UNION ALL
SELECT 'raw.symbol_listings', false, count(*), NULL, NULL FROM symbol_listings
UNION ALL
SELECT 'raw.candles_latest', true, count(*), NULL, max(window_start) FROM ${candles_latest}
UNION ALL
SELECT 'bronze.staged_candles', true, count(*), sum(close_price), max(start_time)
FROM ${staged_candles}
UNION ALL
SELECT 'silver.continuous_candles', false, count(*), sum(close_price), max(window_start)
FROM ${continuous_candles}
UNION ALL
SELECT 'silver.technical_indicators', false, count(*), sum(rsi_14), max(window_start)
FROM ${technical_indicators}
UNION ALL
SELECT 'silver.daily_candles', false, count(*), sum(daily_close), max(trade_date)
FROM ${daily_candles}
UNION ALL
SELECT 'gold.dim_symbols', false, count(*), NULL, NULL FROM ${dim_symbols}
UNION ALL
SELECT 'gold.technical_analysis', false, count(*), sum(sma_20), max(window_start)
FROM ${technical_analysis}
UNION ALL
SELECT 'gold.market_breadth', false, count(*), sum(total_market_volume), max(window_start)
FROM ${market_breadth}
UNION ALL
SELECT 'gold.periodic_performance', false, count(*), sum(liquidity_avg_volume_7d), max(trade_date)
FROM ${periodic_performance}
