SELECT
    sector,
    trade_date,
    count(*) AS symbol_count,
    sum(daily_volume * daily_close) AS turnover,
    avg(return_1d) AS mean_return_1d,
    count(*) FILTER (return_1d > 0) AS gainers,
    first(symbol ORDER BY return_1d DESC, symbol) FILTER (return_1d IS NOT NULL) AS best_symbol
FROM ${periodic_performance}
GROUP BY sector, trade_date
